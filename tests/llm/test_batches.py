"""Short batches of rows and the memory of reused workers."""

import pyarrow as pa

from loamspark.llm import batches


def test_short_batches_hold_the_same_rows():
    given = [pa.RecordBatch.from_pydict({"x": list(range(a, b))}) for a, b in ((0, 7), (7, 7), (7, 10))]
    got = [b.column("x").to_pylist() for b in batches.short(iter(given), 3)]
    assert got == [[0, 1, 2], [3, 4, 5], [6], [7, 8, 9]]


def test_freed_memory_is_returned():
    pool = pa.default_memory_pool()
    before = pool.bytes_allocated()
    held = pa.array(range(1000))
    batches.return_memory()
    assert pool.bytes_allocated() > before and held.to_pylist() == list(range(1000))
