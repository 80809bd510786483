"""Ingestion queries over the landing table of dropped CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.sources import csv_lines as CL
from payrisk.tables import read_table, run_dir


def csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed payment rows, with file_name and line_no, for every data line of the dropped files."""
    return CL.parse_lines(read_table(spark, root, "payment_csv_lines"))


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines go to bronze; every other non-blank line is set aside with its reason.

    Returns the quarantine table read back.
    """
    clean, quarantined = CL.split_clean_and_quarantine(read_table(spark, root, "payment_csv_lines"))
    out = run_dir(spark, "csv_quarantine")
    clean.write.mode("overwrite").parquet(f"{out}/bronze")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# ---------------------------------------------------------------- reference SQL

_CELLS = """
lines AS (
  SELECT line_id, file_name, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text
  FROM payment_csv_lines),
hdr AS (SELECT file_name, text AS header FROM lines WHERE line_no = 1),
cl AS (
  SELECT l.*, h.header,
         list_transform(regexp_extract_all(',' || l.text, ',((?:"[^"]*"|[^,"]+|")*)', 1),
                        lambda c: replace(c, '"', '')) AS cells
  FROM lines l LEFT JOIN hdr h USING (file_name))
"""


def _int(i: int) -> str:
    return f"CASE WHEN regexp_matches(cells[{i}], '^[+-]?[0-9]+$') THEN TRY_CAST(cells[{i}] AS INTEGER) END"


def _dbl(i: int) -> str:
    return (f"CASE WHEN regexp_matches(cells[{i}], '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST(cells[{i}] AS DOUBLE) WHEN cells[{i}] = 'NaN' THEN 'NaN'::DOUBLE END")


def _str(i: int) -> str:
    return f"nullif(cells[{i}], '')"


CSV_INGEST_SQL = "WITH " + _CELLS + f"""
SELECT file_name, line_no, {_int(1)} AS step, {_str(2)} AS type, {_dbl(3)} AS amount, {_str(4)} AS nameOrig,
       {_dbl(5)} AS oldbalanceOrg, {_dbl(6)} AS newbalanceOrig, {_str(7)} AS nameDest,
       {_dbl(8)} AS oldbalanceDest, {_dbl(9)} AS newbalanceDest, {_int(10)} AS isFraud,
       {_int(11)} AS isFlaggedFraud
FROM cl WHERE line_no > 1 AND text <> '' AND (header IS NULL OR text <> header)"""


def _bad(i: int, integer: bool) -> str:
    ok = (f"regexp_matches(cells[{i}], '^[+-]?[0-9]+$') AND TRY_CAST(cells[{i}] AS INTEGER) IS NOT NULL"
          if integer else f"regexp_matches(cells[{i}], '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')")
    return f"(cells[{i}] <> '' AND NOT ({ok}))"


CSV_QUARANTINE_SQL = "WITH " + _CELLS + f""",
r AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN line_no = 1 THEN CASE WHEN text <> '{CL.CSV_HEADER}' THEN 'bad_header' END
              WHEN text = '' THEN NULL
              WHEN text = header THEN 'repeated_header'
              WHEN len(cells) <> 11 THEN 'cell_count'
              WHEN {_bad(1, True)} OR {_bad(3, False)} OR {_bad(5, False)} OR {_bad(6, False)}
                OR {_bad(8, False)} OR {_bad(9, False)} OR {_bad(10, True)} OR {_bad(11, True)} THEN 'bad_value'
         END AS reason
  FROM cl)
SELECT line_id, file_name, line_no, reason FROM r WHERE reason IS NOT NULL"""
