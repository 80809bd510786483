"""Column names, types and fixed vocabularies shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The payment types the model knows, in the order of the one-hot feature columns.
PAYMENT_TYPES = ["PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT"]

# The eleven columns of a raw payment CSV file, in file order, with their types.
CSV_COLUMNS = [
    ("step", T.IntegerType()),
    ("type", T.StringType()),
    ("amount", T.DoubleType()),
    ("nameOrig", T.StringType()),
    ("oldbalanceOrg", T.DoubleType()),
    ("newbalanceOrig", T.DoubleType()),
    ("nameDest", T.StringType()),
    ("oldbalanceDest", T.DoubleType()),
    ("newbalanceDest", T.DoubleType()),
    ("isFraud", T.IntegerType()),
    ("isFlaggedFraud", T.IntegerType()),
]
CSV_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CSV_COLUMNS])
CSV_HEADER = ",".join(n for n, _ in CSV_COLUMNS)

# Landed payments: the CSV columns plus a payment id and the landing time.
PAYMENT_COLUMNS = ["txn_id"] + [n for n, _ in CSV_COLUMNS] + ["ingested_at"]

SILVER_COLUMNS = ["is_renewal", "delta_bal", "is_weekend"]

BASE_FEATURES = [
    "step", "amount",
    "oldbalanceOrg", "newbalanceOrig", "delta_bal",
    "oldbalanceDest", "newbalanceDest", "delta_bal_dest",
    "is_weekend",
    "dest_zero_before", "dest_zero_after",
    "amount_close_to_delta_orig", "amount_close_to_delta_dest",
    "log_amount", "amt_over_old_org", "amt_over_old_dest",
]
TYPE_FEATURES = [f"type_{t}" for t in PAYMENT_TYPES]
ORIG_VELOCITY = ["tx_count_orig_1d", "tx_count_orig_7d", "sum_amount_orig_7d", "max_amount_orig_30d"]
DEST_VELOCITY = ["tx_count_dest_1d", "tx_count_dest_7d", "sum_amount_dest_7d", "max_amount_dest_30d"]

# The 29 model features, in the order the model consumes them.
FEATURES = BASE_FEATURES + TYPE_FEATURES + ORIG_VELOCITY + DEST_VELOCITY
LABEL = "isFraud"

# Velocity windows in steps (one step is one hour): (output column, aggregate, look-back).
ORIG_VELOCITY_SPECS = [
    ("tx_count_orig_1d", "count", 24),
    ("tx_count_orig_7d", "count", 168),
    ("sum_amount_orig_7d", "sum", 168),
    ("max_amount_orig_30d", "max", 720),
]
DEST_VELOCITY_SPECS = [
    ("tx_count_dest_1d", "count", 24),
    ("tx_count_dest_7d", "count", 168),
    ("sum_amount_dest_7d", "sum", 168),
    ("max_amount_dest_30d", "max", 720),
]

# Review budgets reported by the metric bundles, with their column suffixes.
REVIEW_RATES = [(0.001, "0_1pct"), (0.005, "0_5pct"), (0.01, "1pct")]

DEFAULT_MODEL_VERSION = "gbt-20240229-a"
CANDIDATE_VERSION = "gbt-20240325-c"

# Step 1 starts at this instant; one step is one hour.
EPOCH = "2024-03-01 00:00:00"
STEPS_PER_DAY = 24
