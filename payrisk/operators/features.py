"""Silver columns, row features, per-account velocity windows and the feature table.

Every function here maps a DataFrame of payment rows to one with the same rows (repeats
kept, none filtered) plus derived columns, so they compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from payrisk.functions import columns as C
from payrisk.schema import (
    BASE_FEATURES,
    DEST_VELOCITY_SPECS,
    FEATURES,
    LABEL,
    ORIG_VELOCITY_SPECS,
    PAYMENT_TYPES,
)

#: Accounts with many payments that are counted by hour first: at most so many, each with at least
#: LEAST_SAMPLED rows in a sample of this share of all rows.
BUSY, LEAST_SAMPLED, SAMPLED = 500, 100, 0.01


def silver_columns(df: DataFrame, steps_per_day: int = 1) -> DataFrame:
    """Add ``is_renewal``, ``delta_bal`` and ``is_weekend``, the three silver columns."""
    return df.withColumns(
        {
            "is_renewal": C.is_renewal("type"),
            "delta_bal": C.delta("newbalanceOrig", "oldbalanceOrg"),
            "is_weekend": C.is_weekend("step", steps_per_day),
        }
    )


def balance_columns(df: DataFrame) -> DataFrame:
    """Payee balance delta and the payee zero-balance flags."""
    return df.withColumns(
        {
            "delta_bal_dest": C.delta("newbalanceDest", "oldbalanceDest"),
            "dest_zero_before": C.is_zero("oldbalanceDest"),
            "dest_zero_after": C.is_zero("newbalanceDest"),
        }
    )


def consistency_columns(df: DataFrame, tolerance: float = 1.0, absolute_payer_delta: bool = False) -> DataFrame:
    """Flags: the amount matches the payer's / payee's signed balance change within ``tolerance``.

    The payer's delta is signed, so a correct debit (balance falls by the amount) gives 0;
    ``absolute_payer_delta=True`` compares against the size of the change instead.
    """
    orig_delta = C.delta("newbalanceOrig", "oldbalanceOrg")
    if absolute_payer_delta:
        orig_delta = F.abs(orig_delta)
    return df.withColumns(
        {
            "amount_close_to_delta_orig": C.close_to("amount", orig_delta, tolerance),
            "amount_close_to_delta_dest": C.close_to("amount", C.delta("newbalanceDest", "oldbalanceDest"), tolerance),
        }
    )


def ratio_columns(df: DataFrame) -> DataFrame:
    """Log amount and the amount relative to the payer's and payee's prior balances."""
    return df.withColumns(
        {
            "log_amount": C.log1p_amount("amount"),
            "amt_over_old_org": C.ratio_to_balance("amount", "oldbalanceOrg"),
            "amt_over_old_dest": C.ratio_to_balance("amount", "oldbalanceDest"),
        }
    )


def type_columns(df: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Five fixed indicator columns ``type_<T>``, one per known payment type."""
    return df.withColumns(C.type_indicators("type", types or PAYMENT_TYPES))


def row_features(df: DataFrame) -> DataFrame:
    """All row-level features (silver, balance, consistency, ratio, type) in one projection."""
    return df.transform(silver_columns).transform(balance_columns).transform(consistency_columns) \
        .transform(ratio_columns).transform(type_columns)


def velocity(
    df: DataFrame,
    key: str,
    specs: list[tuple[str, str, int]],
    time_col: str = "step",
    amount_col: str = "amount",
    money_scale: int = 2,
    source: DataFrame | None = None,
) -> DataFrame:
    """Sliding per-account aggregates over range frames ``[t - n, t]`` of ``time_col``.

    ``specs`` lists ``(output column, "count" | "sum" | "max", n)``.  A frame holds every
    row of the same account (exact string; NULL accounts form one group) whose time lies
    in the frame, both ends inclusive, including all rows of the current time.  Rows with
    a NULL time see exactly the NULL-time rows of their account.  Counts include rows with
    a NULL amount; sums and maxima skip them and are NULL when nothing is left.

    Rows meet by account, once, and a window counts them there, so each row is exchanged once.
    Busy accounts, and rows without an account, would bring too many rows to one task.  Their rows
    are dealt out by time instead and take their values from :func:`velocity_table`, which has at
    most one row per hour of each.  Both ways count the same.  ``source`` may give a table with the
    same accounts, times and amounts that is cheaper to read again than ``df``.  Sums are exact in
    units of ``10**-money_scale``, so they do not depend on partitioning.
    """
    source = df if source is None else source
    account = F.col(key)
    busy = account.isNull() | account.isin(busy_accounts(source, key))
    rows = df.withColumn("_apart", F.when(busy, F.col(time_col))).repartition(key, "_apart")
    rows = rows.withColumns({"_n": F.lit(1), **_money_parts(amount_col, money_scale), "_max": F.col(amount_col)})
    counted = _windowed(specs, Window.partitionBy(key, "_apart").orderBy(time_col), money_scale)
    names = [s[0] for s in specs]
    hourly = velocity_table(source.where(busy), key, specs, time_col, amount_col, money_scale) \
        .withColumnsRenamed({n: f"_busy_{n}" for n in names})
    rows = join_velocity(rows.withColumns(counted), F.broadcast(hourly), key, time_col)
    return rows.select(*df.columns, *[F.when(busy, F.col(f"_busy_{n}")).otherwise(F.col(n)).alias(n) for n in names])


def busy_accounts(df: DataFrame, key: str) -> list[str]:
    """The accounts with the most payments, if they have very many.

    They are found in a sample, since they decide only how an account's payments are counted,
    never the result.
    """
    counts = df.select(key).sample(SAMPLED, seed=1).where(F.col(key).isNotNull()).groupBy(key).count()
    return [r[0] for r in counts.where(F.col("count") >= LEAST_SAMPLED).orderBy(F.desc("count")).limit(BUSY).collect()]


def _money_parts(amount_col: str, scale: int) -> dict[str, Column]:
    return {"_units": C.exact_units(F.col(amount_col), scale), "_other": C.other_amount(F.col(amount_col), scale)}


def _windowed(specs: list[tuple[str, str, int]], ordered: WindowSpec, money_scale: int) -> dict[str, Column]:
    """The aggregates of ``specs`` over rows that have ``_n``, ``_units``, ``_other`` and ``_max``."""
    windowed = {}
    for name, agg, n in specs:
        w = ordered.rangeBetween(-n, 0)
        if agg == "count":
            windowed[name] = F.sum("_n").over(w).cast("long")
        elif agg == "sum":
            windowed[name] = C.units_to_money(F.sum("_units").over(w), F.sum("_other").over(w), money_scale)
        elif agg == "max":
            windowed[name] = F.max("_max").over(w)
        else:
            raise ValueError(f"unknown velocity aggregate {agg!r}")
    return windowed


def velocity_table(
    df: DataFrame,
    key: str,
    specs: list[tuple[str, str, int]],
    time_col: str = "step",
    amount_col: str = "amount",
    money_scale: int = 2,
) -> DataFrame:
    """One row per (account, time) with the windowed aggregates of :func:`velocity`.

    Keys are returned as ``_vk`` and ``_vt`` for :func:`join_velocity`.
    """
    parts = _money_parts(amount_col, money_scale)
    per_time = df.groupBy(key, time_col).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(name) for name, c in parts.items()], F.max(amount_col).alias("_max"))
    windowed = _windowed(specs, Window.partitionBy(key).orderBy(time_col), money_scale)
    names = [s[0] for s in specs]
    return per_time.withColumns(windowed).select(
        F.col(key).alias("_vk"), F.col(time_col).alias("_vt"), *names)


def join_velocity(df: DataFrame, table: DataFrame, key: str, time_col: str = "step") -> DataFrame:
    """Attach a :func:`velocity_table` to rows on NULL-safe (account, time) keys."""
    cond = F.col(key).eqNullSafe(F.col("_vk")) & F.col(time_col).eqNullSafe(F.col("_vt"))
    return df.join(table, cond, "left").drop("_vk", "_vt")


def velocity_as_of(df: DataFrame, history: DataFrame, key: str, specs: list[tuple[str, str, int]], as_of: str,
                   time_col: str = "step", amount_col: str = "amount", money_scale: int = 2) -> DataFrame:
    """:func:`velocity_table` for rows that each know only part of ``history``.

    A row of ``df`` counts the payments of ``history`` whose ``as_of``, such as the date of
    their batch, is not after its own.  Returns one row per (account, time, as_of), named
    ``_vk``, ``_vt`` and ``_va``.  Both sides are first reduced to one row per (account, time,
    as_of) and meet by account and stretch of time, the longest frame, so that an account brings
    at most two frames' hours to a meeting.
    """
    stretch = max(n for _, _, n in specs) + 1
    cells = history.groupBy(F.col(key).alias("_k"), F.col(time_col).alias("_t"), F.col(as_of).alias("_a")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(C.exact_units(F.col(amount_col), money_scale)).alias("_units"),
        F.sum(C.other_amount(F.col(amount_col), money_scale)).alias("_other"), F.max(amount_col).alias("_max"))
    place = F.floor(F.col("_t") / stretch)
    cells = cells.withColumn("_s", F.explode(F.array_distinct(F.array(place, place + 1))))
    asked = df.select(F.col(key).alias("_vk"), F.col(time_col).alias("_vt"), F.col(as_of).alias("_va")).distinct() \
        .withColumn("_vs", F.floor(F.col("_vt") / stretch))
    # Rows without a time meet each other only, as one moment.
    age = F.coalesce(F.col("_vt") - F.col("_t"), F.lit(0))
    met = asked.join(cells, F.col("_vk").eqNullSafe(F.col("_k")) & F.col("_vs").eqNullSafe(F.col("_s"))
                     & (F.col("_a") <= F.col("_va")) & (age >= 0) & (age < stretch))
    parts = {"count": lambda at: F.sum(at("_n")).cast("long"), "max": lambda at: F.max(at("_max")),
             "sum": lambda at: C.units_to_money(F.sum(at("_units")), F.sum(at("_other")), money_scale)}
    return met.groupBy("_vk", "_vt", "_va").agg(
        *[parts[agg](lambda c, n=n: F.when(age <= n, F.col(c))).alias(name) for name, agg, n in specs])


def velocity_origin(df: DataFrame, specs: list | None = None) -> DataFrame:
    """Per-payer counts, 7-day sum and 30-day max of recent payments."""
    return velocity(df, "nameOrig", specs or ORIG_VELOCITY_SPECS)


def velocity_destination(df: DataFrame, specs: list | None = None) -> DataFrame:
    """Per-payee counts, 7-day sum and 30-day max of recent payments."""
    return velocity(df, "nameDest", specs or DEST_VELOCITY_SPECS)


def of_accounts(history: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Rows of ``history`` whose account in ``key`` also stands in ``key`` of ``df``."""
    accounts = df.select(F.col(key).alias("_account")).distinct()
    return history.join(accounts, F.col(key).eqNullSafe(F.col("_account")), "left_semi")


def feature_table(df: DataFrame, keep: list[str] | None = None, history: DataFrame | None = None,
                  few_accounts: bool = True, as_of: str | None = None) -> DataFrame:
    """The 29 model features then the label (when present), for every input row.

    ``keep`` lists extra columns (ids, account names) placed before the features.
    Features of a row depend only on rows with the same or earlier steps, so adding
    later payments never changes them.  ``history`` gives the payments, those of ``df``
    included, from which velocity is counted; by default they are ``df``.  It is first reduced to
    the accounts of ``df``, unless ``few_accounts`` says that those are most of them.  ``as_of``
    names a column of both by which a row knows the history up to its own value only.
    """
    keep = list(keep or [])
    label = [LABEL] if LABEL in df.columns else []
    needed = set(keep) | {"step", "type", "amount", "nameOrig", "nameDest", "oldbalanceOrg",
                          "newbalanceOrig", "oldbalanceDest", "newbalanceDest", as_of} | set(label)
    base = df.select(*[c for c in df.columns if c in needed])
    if history is None or not few_accounts:
        payers = payees = base if history is None else history
    else:
        payers, payees = [of_accounts(history, base, k) for k in ("nameOrig", "nameDest")]
    # Features of the row alone are added last, so that only the base columns are exchanged.
    out = base
    for key, rows, specs in (("nameOrig", payers, ORIG_VELOCITY_SPECS), ("nameDest", payees, DEST_VELOCITY_SPECS)):
        if as_of:
            table = velocity_as_of(base, rows, key, specs, as_of)
            same = F.col(key).eqNullSafe(F.col("_vk")) & F.col("step").eqNullSafe(F.col("_vt")) & (F.col(as_of) == F.col("_va"))
            out = out.join(table, same, "left").drop("_vk", "_vt", "_va")
        elif history is None:
            out = velocity(out, key, specs, source=base)
        else:
            out = join_velocity(out, velocity_table(rows, key, specs), key)
    return out.transform(row_features).select(*keep, *FEATURES, *label)


__all__ = [
    "BASE_FEATURES",
    "balance_columns",
    "consistency_columns",
    "feature_table",
    "ratio_columns",
    "row_features",
    "silver_columns",
    "type_columns",
    "join_velocity",
    "velocity",
    "velocity_as_of",
    "velocity_destination",
    "velocity_table",
    "velocity_origin",
]
