"""payrisk: payment-risk analytics on Spark DataFrames.

Loads payment records into layered Parquet tables, derives balance, consistency and
per-account velocity features, trains and applies a class-weighted boosted-tree model,
and produces review queues, alert summaries and exact ranking metrics.  Every step is
a DataFrame transformation; nothing collects payment rows onto one machine.
"""

__all__ = ["schema"]
