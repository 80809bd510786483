"""The trail of money that leaves a fraud and is passed on from account to account.

Money that reaches an account may have been passed on by any payment that the account sends
within the next hours.  The search goes move by move over (account, step) cells, not payments:
however busy an account is, it has one cell for each hour.  Each move looks only at cells that
money has newly reached, and meets them with later payments by account and stretch of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payrisk.tables import run_dir, stored


def with_neighbour(cells: DataFrame, others: DataFrame, low: int, high: int) -> DataFrame:
    """Rows of ``cells`` whose account is in ``others`` too, ``low`` to ``high`` steps later.

    Negative numbers look back.  Both tables have the columns ``account`` and ``step``.
    """
    stretch = high - low + 1
    place = lambda step: F.floor(step / stretch)
    spread = others.select(F.col("account").alias("_a"), F.col("step").alias("_t")).distinct().withColumn(
        "_s", F.explode(F.array_distinct(F.array(place(F.col("_t") - high), place(F.col("_t") - low)))))
    near = (F.col("_t") - F.col("step")).between(low, high)
    return cells.join(spread, (F.col("account") == F.col("_a")) & (place(F.col("step")) == F.col("_s")) & near, "left_semi")


def money_trail(transfers: DataFrame, window: int = 24) -> DataFrame:
    """Rows of ``transfers`` on the trail of a fraud, with ``hops`` and ``moved_on``.

    ``transfers`` has ``sender``, ``receiver`` and ``step``, none of them null, and ``isFraud``.
    A fraud starts a trail with 0 hops.  Another row continues one if its sender received money of
    the trail 1 to ``window`` steps before; ``hops`` is the least number of moves from a fraud.
    ``moved_on`` says whether the receiver sends anything 1 to ``window`` steps later.  Trails
    may have any length, as time only moves forward.
    """
    folder = run_dir(transfers.sparkSession, "money_trail")
    rows = stored(transfers, f"{folder}/transfers")
    spark = rows.sparkSession
    links = stored(rows.select(F.col("sender").alias("account"), "step", "receiver").distinct(), f"{folder}/links")
    arrived = lambda sent: sent.select(F.col("receiver").alias("account"), "step").distinct()
    cells = ["account", "step"]

    reached = f"{folder}/reached"
    fresh = stored(arrived(rows.where("isFraud = 1")), f"{reached}/hops=0")
    hops = 0
    while not fresh.isEmpty():
        hops += 1
        known = spark.read.schema(fresh.schema).parquet(*[f"{reached}/hops={h}" for h in range(hops)])
        moved = arrived(with_neighbour(links, fresh, -window, -1))
        fresh = stored(moved.join(known, cells, "left_anti"), f"{reached}/hops={hops}")

    # A sender's cell is as far from a fraud as the nearest arrival within its window, plus one.
    when = spark.read.schema("account string, step int, hops int").parquet(reached)
    senders = links.select(*cells).distinct()
    stretch = F.floor(F.col("step") / window)
    near = when.select(F.col("account").alias("_a"), F.col("step").alias("_t"), "hops", F.explode(F.array(stretch, stretch + 1)).alias("_s"))
    since = F.col("step") - F.col("_t")
    depth = senders.join(near, (F.col("account") == F.col("_a")) & (stretch == F.col("_s")) & since.between(1, window)) \
        .groupBy(*cells).agg((F.min("hops") + 1).alias("_depth"))
    on = with_neighbour(when.select(*cells), senders, 1, window).withColumn("_on", F.lit(True))
    found = rows.join(depth.withColumnRenamed("account", "sender"), ["sender", "step"], "left") \
        .withColumn("hops", F.when(F.col("isFraud") == 1, 0).otherwise(F.col("_depth")).cast("int")).where("hops is not null")
    return found.join(on.withColumnRenamed("account", "receiver"), ["receiver", "step"], "left") \
        .select(*transfers.columns, "hops", F.coalesce("_on", F.lit(False)).alias("moved_on"))


__all__ = ["money_trail", "with_neighbour"]
