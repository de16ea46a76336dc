from itertools import combinations

import numpy as np
import pytest
from loamspark.plans.streamflow import intervention_test

MONTHLY = "pair_id long, year int, month int, d_flow double, d_quick double, d_base double"


def test_chance_equals_that_of_all_deals(spark):
    values = [1.0, 2.0, 0.5, 1.5, 4.0, 3.0, 2.5, 5.0]
    rows = [(1, 2011 + i // 4 * 2, i % 4 + 1, v, 7.1, None) for i, v in enumerate(values)]
    swapped = [(2, *r[1:3], -r[3], -7.1, None) for r in rows]
    got = {(r.pair_id, r.measure): r for r in intervention_test(spark.createDataFrame(rows + swapped, MONTHLY)).collect()}
    assert set(got) == {(p, m) for p in (1, 2) for m in ("flow", "quick")}  # no base differences at all
    change = lambda late: np.mean([values[i] for i in late]) - np.mean([v for i, v in enumerate(values) if i not in late])
    seen = change((4, 5, 6, 7))
    deals = [abs(change(c)) >= abs(seen) - 1e-12 for c in combinations(range(8), 4)]
    row = got[1, "flow"]
    assert (row.n_before, row.n_after) == (4, 4) and row.change == pytest.approx(seen)
    assert row.p_value == pytest.approx(np.mean(deals), abs=0.02)
    assert got[2, "flow"].p_value == row.p_value and got[2, "flow"].change == pytest.approx(-seen)
    assert got[1, "quick"].p_value == 1.0


def test_one_sided_series_give_no_row(spark):
    rows = [(1, 2010, 1, 1.0, 1.0, 1.0), (1, 2011, 1, 2.0, 1.0, 1.0)]
    assert intervention_test(spark.createDataFrame(rows, MONTHLY)).count() == 0
