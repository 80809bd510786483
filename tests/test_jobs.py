"""The jobs from dropped files to published scores, on small tables."""

import tempfile

import pytest

from payrisk.plans import jobs as J
from payrisk.queries.evaluation import require_columns
from payrisk.schema import CSV_COLUMNS


def _paths():
    return J.LayerPaths(tempfile.mkdtemp(prefix="payrisk-job-"))


def test_layers_from_files_equal_those_from_lines(spark):
    folder = tempfile.mkdtemp(prefix="payrisk-csv-")
    # Made-up drop file with an empty first cell and a quoted comma.
    lines = [",".join(n for n, _ in CSV_COLUMNS), ",PAYMENT,313.21,C1,1,2,M1,0,0,0,0", '2,TRANSFER,"1,000.5",C2,1,2,C3,0,0,1,0']
    with open(f"{folder}/drop.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    table = spark.createDataFrame([(i, "drop.csv", i, t) for i, t in enumerate(lines, 1)],
                                  "line_id long, file_name string, line_no int, line string")
    from_files, from_lines = J.job_layers(spark, folder, _paths()), J.job_layers(spark, table, _paths())
    assert from_files.count() == 2 and from_files.exceptAll(from_lines).count() == 0


def test_missing_columns_are_rejected(spark):
    with pytest.raises(ValueError):
        require_columns(spark.range(1), "score", "isFraud")
