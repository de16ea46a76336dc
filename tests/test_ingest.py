import datetime as dt
import os

import pytest
from tests.conftest import write_tables

# Made-up logger downloads in the raw text layout: preamble, header, units,
# kinds, then data lines.  The first file has a reset clock (year 2000), a
# reading exactly 30 days before the download date and a repeated timestamp;
# the second reorders the channels, drops "_Avg" and overlaps in time.
FILE_A = "BDT_A_soil_20180501.dat"
LINES_A = [
    '"TOA5","BDT_A"',
    '"TIMESTAMP","RECORD","STATNAME","BATT","PTEMP","VWC_d1(1)","VWC_d1_Avg(2)","Temp_d1_Avg(1)","VWC_zz_Avg(1)"',
    '"TS","RN","","V","C","%","%","C","%"',
    '"","","Smp","Min","Avg","Avg","Avg","Avg","Avg"',
    '"2000-01-01 00:00:00",1,"BDT_A",12.6,11.0,10.0,11.0,9.0,1.0',
    '"2018-04-01 00:00:00",2,"BDT_A",12.6,11.0,20.0,21.0,9.0,1.0',
    '"2018-04-28 00:00:00",3,"BDT_A",12.6,11.0,30.0,31.0,9.0,1.0',
    '"2018-04-28 00:00:00",4,"BDT_A",12.6,11.0,99.0,99.0,9.0,1.0',
    '"2018-04-28 00:30:00",5,"BDT_A",12.6,11.0,"NAN",32.0,9.0,1.0',
]
FILE_B = "BDT_A_soil_20180502.dat"
LINES_B = [
    '"TOA5","BDT_A"',
    '"TIMESTAMP","RECORD","STATNAME","BATT","PTEMP","VWC_d1_Avg(2)","VWC_d1_Avg(1)"',
    '"TS","RN","","V","C","%","%"',
    '"","","Smp","Min","Avg","Avg","Avg"',
    '"2018-04-28 00:30:00",6,"BDT_A",12.6,11.0,42.0,41.0',
]


def logger_folder(spark, folder):
    lines = [(FILE_A, i + 1, t) for i, t in enumerate(LINES_A)] + [(FILE_B, i + 1, t) for i, t in enumerate(LINES_B)]
    wiring = [
        ("BDTA", 4, "VWC_d1_Avg(1)", -2, "VWC"),
        ("BDTA", 4, "VWC_d1_Avg(2)", -12, "VWC"),
        ("BDTA", 4, "Temp_d1_Avg(1)", -12, "Temp"),
    ]
    design = [("BDTA", 4, "a", "Sentek", "x1"), ("BDTA", 4, "a", "Dendrometer", "t1")]
    return write_tables(spark, folder, {
        "logger_lines": (lines, "download string, line_no int, text string"),
        "sensor_wiring": (wiring, "logger string, plot int, loggernet_name string, height int, research_variable string"),
        "plot_design": (design, "logger string, plot int, subplot string, sensor string, variable_address string"),
    })


def test_observation_append_is_idempotent(spark, scratch):
    from loamspark.plans import catalogue

    ddl = "download string, site string, ts timestamp_ntz, variable string, value double"
    t = dt.datetime(2020, 5, 1, 0, 30)
    first = spark.createDataFrame([("d1", "4a", t, "VWC_2", 30.0), ("d1", "4a", t, "VWC_12", 31.0)], ddl)
    path = os.path.join(scratch, "observations")
    catalogue.append_observations(spark, first, path)
    # The same keys again, one with a different value, plus one new key.
    again = spark.createDataFrame(
        [("d1", "4a", t, "VWC_2", 99.0), ("d1", "4a", t, "VWC_12", 31.0), ("d2", "4a", t, "VWC_2", 28.0)], ddl
    )
    table = catalogue.append_observations(spark, again, path)
    got = sorted((r.download, r.variable, r.value) for r in table.collect())
    assert got == [("d1", "VWC_12", 31.0), ("d1", "VWC_2", 30.0), ("d2", "VWC_2", 28.0)]


def test_observation_facts_add_only_missing_records(spark, scratch):
    from loamspark.plans import catalogue

    folder = logger_folder(spark, os.path.join(scratch, "tables"))
    out = os.path.join(scratch, "out")
    path = catalogue.observation_table_path(spark, out)
    t = dt.datetime(2018, 4, 28)
    ddl = "download string, site string, ts timestamp_ntz, variable string, value double, unit string, method string, medium string, equipment_id string"
    # Made-up record under a key that the downloads report too, with another value.
    spark.createDataFrame([(FILE_A, "4a", t, "VWC_2", -5.0, "%", "Sentek", "soil", "4a_Sentek")], ddl).write.parquet(path)
    for _ in range(2):
        facts = catalogue.observation_facts(spark, folder, out)
        assert sorted(r.value for r in facts.collect()) == [30.0, 31.0, 32.0, 41.0, 42.0]
        assert sorted(r.value for r in spark.read.parquet(path).collect()) == [-5.0, 31.0, 32.0, 41.0, 42.0]


def test_observation_facts_are_not_regrouped(spark, scratch, capsys):
    from loamspark.plans import catalogue

    folder = logger_folder(spark, os.path.join(scratch, "tables"))
    catalogue.observation_facts(spark, folder, os.path.join(scratch, "out")).explain()
    shown = capsys.readouterr().out
    assert "Generate" in shown and "Aggregate" not in shown and "Exchange" not in shown
