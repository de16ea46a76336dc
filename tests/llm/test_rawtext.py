"""Words of Arrow text columns, and what is sent along with functions that use them."""

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from loamspark.llm import rawtext


def test_words_stay_in_their_text():
    texts = ["Ab  cd", None, "", "ab", "cd\tAB\n", "é ab"]
    found = [w for _, raw, offsets in rawtext.chunks(pa.array(texts), 5) for w in [rawtext.words(raw, offsets)]]
    assert np.concatenate([w.count for w in found]).tolist() == [2, 0, 0, 1, 2, 2]
    own = np.concatenate([w.hash for w in found])
    ab, cd = own[0], own[1]
    assert own.tolist() == [ab, cd, ab, cd, ab, own[5], ab] and len({ab, cd, own[5]}) == 3


def test_functions_travel_without_their_tables():
    rawtext.words(*rawtext.bytes_and_offsets(pa.array(["some text"])))
    assert len(cloudpickle.dumps(lambda column: [rawtext.words(raw, at) for _, raw, at in rawtext.chunks(column)])) < 100_000
    assert len(cloudpickle.dumps(rawtext.words)) < 100_000
