"""Named queries over a folder of payment tables.

Every query is a function ``(spark, root) -> DataFrame`` that reads the tables it needs
from ``root`` (``<root>/<table>.parquet``) and returns its result.  Exact queries carry a
``<NAME>_SQL`` constant beside them that states the same result in plain SQL.
"""
