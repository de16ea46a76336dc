import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loamspark.operators.baseflow import baseflow


def test_worked_example():
    got = baseflow(np.array([2.0, 8.0, 3.0, 1.0, 4.0]))
    assert got == pytest.approx([1.224128, 1.152098, 1.055148, 1.0, 1.004219], abs=1e-6)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1e4, allow_nan=False), min_size=1, max_size=60))
def test_baseflow_bounded_by_flow(flows):
    x = np.array(flows)
    b = baseflow(x)
    assert np.all(b <= x + 1e-9)
    assert np.all(b >= -1e-9)
