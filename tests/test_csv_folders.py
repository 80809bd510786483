"""Payments from folders of CSV files: nested, split among tasks, and equal to parsed lines."""

import os
import tempfile

from payrisk.plans import jobs as J
from payrisk.schema import CSV_COLUMNS, CSV_HEADER
from payrisk.sources.csv_lines import parse_lines, payments_from_files


def test_nested_files_read_by_many_tasks(spark):
    folder = tempfile.mkdtemp(prefix="payrisk-csv-")
    # Made-up drop files: a byte-order mark, carriage returns, repeated headers, blank lines.
    body = [f"{i},PAYMENT,{i}.5,C{i},1,2,M1,0,0,0,0" for i in range(4_000)]
    body[900:900] = ["", CSV_HEADER, "other,header"]
    files = {"a.csv": [CSV_HEADER, *body], "sub/b.csv": ["﻿" + CSV_HEADER + "\r", "1,DEBIT,2,C1\r", CSV_HEADER + "\r"],
             "sub/deep/c.csv": ["other,header", "3,TRANSFER,,C2", "other,header", CSV_HEADER], "sub/empty.csv": []}
    rows = []
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))
        rows += [(name, i, line) for i, line in enumerate(lines, 1)]
    names = [n for n, _ in CSV_COLUMNS]
    want = parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")).select(*names)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = payments_from_files(spark, folder).checkpoint()
        parts = spark.read.text(folder, recursiveFileLookup=True).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert parts > 5 and got.count() == want.count() == 4_001 + 1 + 2
    assert got.select(*names).exceptAll(want).isEmpty() and want.exceptAll(got.select(*names)).isEmpty()


def test_first_run_without_frauds_has_no_model(spark):
    folder = tempfile.mkdtemp(prefix="payrisk-csv-")
    with open(f"{folder}/drop.csv", "w", encoding="utf-8") as out:
        out.write(CSV_HEADER + "\n" + "".join(f"{i},PAYMENT,1,C1,1,2,M1,0,0,0,0\n" for i in range(1, 30)))
    paths = J.LayerPaths(tempfile.mkdtemp(prefix="payrisk-job-"))
    row = J.job_run_all(spark, folder, paths).first()
    assert (row.bronze_rows, row.silver_rows, row.valid_roc_auc) == (29, 29, None) and row.scale_pos_weight > 20
    assert not os.path.exists(paths.model)
