"""Malformed CSV lines and amounts that are no numbers.  All rows are made up for the test."""

import math

import pytest
from pyspark.sql import functions as F

from payrisk.functions.columns import start_of_hour
from payrisk.operators.features import velocity_origin
from payrisk.sources.csv_lines import parse_lines, split_cells, split_clean_and_quarantine


@pytest.mark.parametrize("line, cells", [
    (",PAYMENT,3.5", ["", "PAYMENT", "3.5"]),
    (",,", ["", "", ""]),
    ("", [""]),
    ('1,"1,204.50",x', ["1", "1,204.50", "x"]),
    ('1,a "b, c" d,x', ["1", "a b, c d", "x"]),
    ('1,"open,x', ["1", "open", "x"]),
    ("1," + "y" * 200_000 + ",x", ["1", "y" * 200_000, "x"]),
])
def test_cells(spark, line, cells):
    assert spark.createDataFrame([(line,)], "text string").select(split_cells(F.col("text"))).first()[0] == cells


def test_empty_first_cell_keeps_columns_in_place(spark):
    header = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
    lines = [(1, "f", 1, header), (2, "f", 2, ",PAYMENT,313.21,C1,1,2,M1,0,0,0,0")]
    table = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    row = parse_lines(table).first()
    assert (row.step, row.type, row.amount, row.nameOrig) == (None, "PAYMENT", 313.21, "C1")
    clean, quarantined = split_clean_and_quarantine(table)
    assert clean.count() == 1 and quarantined.isEmpty()


def test_amounts_that_are_no_numbers(spark):
    rows = [("a", 1, 0.1), ("a", 2, 0.2), ("b", 1, math.inf), ("b", 2, 1.0), ("c", 1, math.nan), ("d", 1, 1e300), ("e", 1, None)]
    got = velocity_origin(spark.createDataFrame(rows, "nameOrig string, step int, amount double")).collect()
    name = next(c for c in got[0].asDict() if "sum" in c)
    sums = {(r.nameOrig, r.step): r[name] for r in got}
    assert sums["a", 2] == 0.3 and sums["b", 2] == math.inf and math.isnan(sums["c", 1]) and sums["d", 1] == 1e300 and sums["e", 1] is None


def test_alert_hour_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = spark.sql("select timestamp_ntz'2024-03-10 02:30:15.25' as t").select(start_of_hour("t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert at == "2024-03-10 02:00:00"
