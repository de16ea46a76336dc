import datetime as dt
import os

from loamspark.sources.gauge_files import load_gauge_files


def put(folder, source, name, text):
    os.makedirs(f"{folder}/source={source}", exist_ok=True)
    with open(f"{folder}/source={source}/{name}", "w") as f:
        f.write(text)


def test_columns_count_by_name_and_bad_lines_are_set_aside(spark, scratch):
    # Made-up files: two layouts, a repeated line, and lines that cannot be read.
    flow, rain = scratch + "/flow", scratch + "/rain"
    put(flow, "007", "a.csv", "DAY,FLOW__CF\n05-Jan-07,1.5\n05-Jan-07,1.5\n32-Jan-07,2\n06-JAN-69,NA\n07-Jan-07,wet\n")
    put(flow, "east fork", "b.csv", 'note,FLOW__CF,DAY\n"a, b",,05-Feb-68\n,3e2,06-Feb-07\n')
    put(rain, "R1", "r.csv", "DATE,PRCP\n2007-01-05,0.1\n2007-02-30,0.1\n")
    got = load_gauge_files(spark, flow, rain, scratch + "/out")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("flow", "007", dt.date(2007, 1, 5), 1.5), ("flow", "007", dt.date(2007, 1, 5), 1.5),
        ("flow", "007", dt.date(1969, 1, 6), None),
        ("flow", "east fork", dt.date(2068, 2, 5), None), ("flow", "east fork", dt.date(2007, 2, 6), 300.0),
        ("rain", "R1", dt.date(2007, 1, 5), 0.1),
    ], key=str)
    rejects = spark.read.parquet(scratch + "/out/gauge_file_rejects/*")
    assert sorted(r.line for r in rejects.collect()) == ["07-Jan-07,wet", "2007-02-30,0.1", "32-Jan-07,2"]
    assert all(r.file.endswith(".csv") for r in rejects.collect())
