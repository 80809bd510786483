"""Parsing dropped payment CSV files, held as one row per physical line.

A landing table keeps every line of every dropped file with its ``file_name`` and
``line_no``.  Parsing it with column expressions (rather than a file reader) keeps every
line accountable: bad cells become NULL, bad lines can be quarantined with a reason, and
nothing is silently dropped.  The schema is fixed, never inferred; columns bind by
position.

:func:`payments_from_files` parses CSV files on storage by the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from payrisk.schema import CSV_COLUMNS, CSV_HEADER

# A cell: what follows a comma, up to the next comma outside quotes.  The text gets a comma in
# front, so that the first cell has one too; a quote that is never closed is a plain character.
CELL_PATTERN = r',((?:"[^"]*"|[^,"]++|")*+)'
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_text(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\\x{FEFF}", ""), "\\r$", "")


def split_cells(text: Column) -> Column:
    """Cells split on commas outside double quotes, with the quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CELL_PATTERN), 1)
    return F.transform(raw, lambda c: F.regexp_replace(c, '"', ""))


def _int_cell(cell: Column) -> Column:
    """An integer cell: NULL unless plain digits within 32 bits."""
    return F.when(cell.rlike(INT_PATTERN), cell.try_cast("int"))


def parse_cells(cells: Column) -> list[Column]:
    """The eleven typed payment columns from an array of cells; short rows get NULLs."""
    out = []
    for i, (name, dtype) in enumerate(CSV_COLUMNS):
        cell = F.try_element_at(cells, F.lit(i + 1))
        if isinstance(dtype, T.IntegerType):
            v = _int_cell(cell)
        elif isinstance(dtype, T.DoubleType):
            v = F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double")) \
                .when(cell == F.lit("NaN"), F.lit(float("nan")))
        else:
            v = F.when(cell != F.lit(""), cell)
        out.append(v.cast(dtype).alias(name))
    return out


def with_headers(lines: DataFrame) -> DataFrame:
    """Lines with their cleaned ``text`` and their file's cleaned first line ``header``.

    Adaptive execution broadcasts the headers, one row per file, when they are small enough,
    and splits an oversized file otherwise.
    """
    lines = lines.withColumn("text", clean_text(F.col("line")))
    headers = lines.where(F.col("line_no") == 1).select(F.col("file_name").alias("_f"),
                                                        F.col("text").alias("header"))
    return lines.join(headers, F.col("file_name") == F.col("_f"), "left").drop("_f")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed payment rows with ``file_name`` and ``line_no``, one per data line.

    Line 1 of each file is the header and is skipped whatever it says; so are blank lines
    and lines equal to the file's header.  Every other line gives exactly one row.
    """
    h = with_headers(lines)
    data = h.where((F.col("line_no") > 1) & (F.col("text") != "") &
                   (F.col("header").isNull() | (F.col("text") != F.col("header"))))
    cells = split_cells(F.col("text"))
    return data.select("file_name", "line_no", *parse_cells(cells))


def quarantine_reasons(h: DataFrame) -> DataFrame:
    """Lines (with ``text`` and ``header``) plus ``reason``: NULL for a clean data row or a skipped blank line."""
    cells = split_cells(F.col("text"))
    bad_value = F.lit(False)
    for i, (_, dtype) in enumerate(CSV_COLUMNS):
        if isinstance(dtype, T.StringType):
            continue
        cell = F.try_element_at(cells, F.lit(i + 1))
        ok = _int_cell(cell).isNotNull() if isinstance(dtype, T.IntegerType) else cell.rlike(DECIMAL_PATTERN)
        bad_value = bad_value | ((cell != F.lit("")) & ~ok)
    reason = (
        F.when(F.col("line_no") == 1,
               F.when(F.col("text") != F.lit(CSV_HEADER), F.lit("bad_header")))
        .when(F.col("text") == F.lit(""), F.lit(None))
        .when(F.col("text") == F.col("header"), F.lit("repeated_header"))
        .when(F.size(cells) != len(CSV_COLUMNS), F.lit("cell_count"))
        .when(bad_value, F.lit("bad_value"))
    )
    return h.withColumn("reason", reason)


def split_clean_and_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed rows, quarantined lines with their reason) from a line table."""
    checked = quarantine_reasons(with_headers(lines))
    clean = checked.where((F.col("line_no") > 1) & (F.col("text") != "") & F.col("reason").isNull()) \
        .select("file_name", "line_no", *parse_cells(split_cells(F.col("text"))))
    quarantined = checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")
    return clean, quarantined


def payments_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed payment rows from the CSV files in a folder and all its subfolders.

    They are the rows that :func:`parse_lines` gives for the same lines, with ``file_name``.
    Large files are read by many tasks: a data line only needs its file's header, to tell apart
    the header's repeats, and that is the first line that the file's first part holds.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"), clean_text(F.col("value")).alias("text"))
    headers = lines.where(F.col("_start") == 0).groupBy(F.col("file_name").alias("_f")).agg(
        F.min_by("text", "_at").alias("header"))
    data = lines.join(headers, F.col("file_name") == F.col("_f")).where((F.col("text") != "") & (F.col("text") != F.col("header")))
    return data.select("file_name", *parse_cells(split_cells(F.col("text"))))
