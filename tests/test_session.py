import os
from urllib.parse import urlparse

from loamspark.session import RoundFiles


def local_path(path):
    return urlparse(path).path if path.startswith("file:") else path


def test_round_files_delete_only_released_rounds(spark):
    files = RoundFiles(spark)
    frames = [files.write(spark.range(k + 1)) for k in range(3)]
    written = list(files.paths)
    assert all(os.path.isdir(local_path(p)) for p in written)
    files.release(keep=1)
    assert [os.path.isdir(local_path(p)) for p in written] == [False, False, True]
    assert frames[-1].count() == 3
    files.release(keep=0)
    assert not os.path.exists(local_path(files.base))


def test_hand_over_leaves_result_to_parent(spark):
    parent, child = RoundFiles(spark), RoundFiles(spark)
    kept = child.write(spark.range(5))
    child.hand_over(parent)
    assert child.paths == [] and len(parent.paths) == 1
    assert kept.count() == 5
    parent.release(keep=0)
    assert not os.path.exists(local_path(child.base))


def test_write_counting_counts_in_the_write(spark):
    from pyspark.sql import functions as F

    files = RoundFiles(spark)
    df, n = files.write_counting(spark.range(10), F.col("id") % 3 == 0)
    assert n == 4 and df.count() == 10
    _, none = files.write_counting(spark.range(0), F.lit(True))
    assert none == 0
    files.release(keep=0)
