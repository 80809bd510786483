"""Layers, gold partitions, incremental updates, score merges and CSV parsing."""

import os
import tempfile

import pytest
from payrisk.sources import csv_lines as CL


def _tmp():
    return tempfile.mkdtemp(prefix="payrisk-layer-")


def test_csv_lines_made_up(spark):
    # Made-up drop file: bad header, BOM, CR, quotes, short and long rows, junk cells.
    lines = [
        "﻿step,type,amount,name_orig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud\r",
        '1,PAYMENT,"1,204.50","C1",n/a,NaN,M2,0,0,0,0\r',
        "",
        "2,TRANSFER,5.5,C3",
        "3, CASH_OUT ,1e2,C4,1,2,C5,3,4,1,0,extra,cells",
        "﻿step,type,amount,name_orig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud",
        "99999999999,DEBIT,1,C6,1,1,C7,1,1,0,0",
    ]
    df = spark.createDataFrame([(i + 1, "drop/f.csv", i + 1, t) for i, t in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    rows = {r.line_no: r for r in CL.parse_lines(df).collect()}
    assert sorted(rows) == [2, 4, 5, 7]
    assert rows[2].amount is None and rows[2].nameOrig == "C1" and rows[2].oldbalanceOrg is None
    assert str(rows[2].newbalanceOrig) == "nan"
    assert rows[4].oldbalanceOrg is None and rows[4].isFraud is None
    assert rows[5].type == " CASH_OUT " and rows[5].amount == 100.0 and rows[5].isFlaggedFraud == 0
    assert rows[7].step is None
    _, q = CL.split_clean_and_quarantine(df)
    reasons = {r.line_no: r.reason for r in q.collect()}
    assert reasons == {1: "bad_header", 2: "bad_value", 4: "cell_count", 5: "cell_count",
                       6: "repeated_header", 7: "bad_value"}
