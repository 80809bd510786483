"""Quality classifier: a generalised additive model with pairwise interactions.

A document's score is the logistic of a sum of table look-ups: one table per text feature
and one per pair of features that interact.  The tables are learned by cyclic boosting:
round after round, each feature in turn gets a shallow tree on its bins, and the tree's
values are added to the feature's table.  Scoring a document is a handful of additions,
and every table can be read and plotted by the people who own the filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from payrisk.tables import materialize, read_table

#: Text features, in the order in which the model reads them.
FEATURES = (
    "words", "word_chars", "distinct_words", "repeated_lines", "line_words", "upper", "digits",
    "white", "stops", "commas", "marks", "pipes", "symbols", "quotes", "not_ascii", "repeated_words",
)
#: Documents with a label at or above this score pass.
THRESHOLD = 0.3
#: Labelled documents that a fit may use; more are thinned by a hash of their id.
FIT_ROWS = 200_000


def _classes() -> np.ndarray:
    """For each byte value, one bit per class of character that a feature counts."""
    kinds = (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".", b",;:", b"!?", b"|",
        b"#$%&*+<=>@[\\]^_`{}~/", b"\"'()", bytes(range(192, 256)),
    )
    table = np.zeros((len(kinds), 256), dtype=bool)
    for row, members in zip(table, kinds, strict=True):
        row[list(members)] = True
    return table


BYTE_CLASSES = _classes()


def text_features(text: str | None) -> tuple[float, ...]:
    """The model's inputs for one whole text.  Null counts as empty; an empty text is all 0."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0.0,) * len(FEATURES)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, digits, white, stops, commas, marks, pipes, symbols, quotes, not_ascii = (BYTE_CLASSES @ counts).tolist()
    lines = raw.split(b"\n")
    n, size = len(words), len(raw)
    return (
        float(np.log1p(n)), (size - white) / n, len(set(words)) / n, 1 - len(set(lines)) / len(lines), n / len(lines),
        upper / size, digits / size, white / size, stops / n, commas / n, marks / n, pipes / n, symbols / n,
        quotes / n, not_ascii / size, sum(map(bytes.__eq__, words, words[1:])) / n,
    )


@F.pandas_udf(ArrayType(FloatType()))
def features_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([np.array(text_features(t), np.float32) for t in batch], dtype=object)


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and look-up tables.  Adding the tables' values gives the log-odds."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        odds = np.full(len(x), self.base)
        for values, edges, table in zip(x.T, self.edges, self.tables, strict=True):
            odds += table[np.searchsorted(edges, values, side="right")]
        coarse = [np.searchsorted(e, v, side="right") for v, e in zip(x.T, self.pair_edges, strict=True)]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            odds += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-odds))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _best_cut(grad: np.ndarray, hess: np.ndarray, least: float) -> tuple[float, int]:
    """The gain of the best split of consecutive bins, and the bins left of it."""
    g, h = grad.cumsum(), hess.cumsum()
    left, right = h[:-1], h[-1] - h[:-1]
    gain = np.where((left >= least) & (right >= least), g[:-1] ** 2 / (left + 1) + (g[-1] - g[:-1]) ** 2 / (right + 1), -1)
    return (float(gain.max() - g[-1] ** 2 / (h[-1] + 1)), int(gain.argmax()) + 1) if len(gain) else (-1.0, 0)


def shallow_tree(grad: np.ndarray, hess: np.ndarray, leaves: int = 3, least: float = 2.0) -> np.ndarray:
    """Values per bin of a tree with few leaves, fitted to sums of gradients by bin."""
    parts = [(0, len(grad))]
    while len(parts) < leaves:
        cuts = [(*_best_cut(grad[a:b], hess[a:b], least), a, b) for a, b in parts]
        gain, cut, a, b = max(cuts)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    out = np.zeros(len(grad))
    for a, b in parts:
        out[a:b] = grad[a:b].sum() / (hess[a:b].sum() + 1)
    return out


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 300, rate: float = 0.1, bins: int = 64, pairs: int = 8, pair_bins: int = 8
) -> AdditiveModel:
    """Learn the tables from feature rows and 0/1 labels.

    First the single features are boosted in turn; then the pairs whose grid explains most
    of what is left are boosted the same way.  A table without both labels scores its base.
    """
    rate_of_one = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(rate_of_one / (1 - rate_of_one)))
    if not len(y):
        x = np.zeros((1, len(FEATURES)))
        y, rounds = np.zeros(1), 0
    edges = [_edges(v, bins) for v in x.T]
    binned = [np.searchsorted(e, v, side="right") for v, e in zip(x.T, edges, strict=True)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    odds = np.full(len(y), base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for b, table in zip(binned, tables, strict=True):
            r, h = residual()
            step = rate * shallow_tree(np.bincount(b, r, len(table)), np.bincount(b, h, len(table)))
            table += step
            odds += step[b]

    pair_edges = [_edges(v, pair_bins) for v in x.T]
    coarse = [np.searchsorted(e, v, side="right") for v, e in zip(x.T, pair_edges, strict=True)]
    shape = [len(e) + 1 for e in pair_edges]

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r, h = residual()
        cell = coarse[a] * shape[b] + coarse[b]
        return cell, np.bincount(cell, r, shape[a] * shape[b]), np.bincount(cell, h, shape[a] * shape[b])

    def strength(pair: tuple[int, int]) -> float:
        _, g, h = grid(*pair)
        return float((g**2 / (h + 1)).sum())

    chosen = sorted(combinations(range(x.shape[1]), 2), key=strength, reverse=True)[: pairs if rounds else 0]
    pair_tables = [np.zeros((shape[a], shape[b])) for a, b in chosen]
    for _ in range(rounds // 5):
        for (a, b), table in zip(chosen, pair_tables, strict=True):
            cell, g, h = grid(a, b)
            step = rate * g / (h + 5)
            table += step.reshape(table.shape)
            odds += step[cell]
    return AdditiveModel(edges, base, tables, chosen, pair_edges, pair_tables)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from the fit: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(features: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on labelled documents that are not held out.

    ``features`` has doc_id and features.  At most about ``fit_rows`` rows, chosen by a hash
    of the id, come to the driver, so its memory does not depend on the corpus.  Labels that
    are null or have no document are ignored; each of several labels of a document counts.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    total = known.count()
    if total > fit_rows:
        share = int(fit_rows / total * 1_000_000)
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < share)
    rows = features.select("doc_id", "features").join(known, "doc_id").select("doc_id", "features", "quality").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, rows["quality"].to_numpy(float))


def score_column(spark: SparkSession, model: AdditiveModel) -> Column:
    """The model's score of a ``features`` column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=float)
        return pd.Series(shared.value.score(np.array(features.tolist(), float)))

    return score("features")


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's columns with ``score`` (0 to 1, higher: better) and ``predicted``.

    The features of all texts are computed once and stored.  Null and empty texts are scored
    like any other; repeated rows are scored alike.
    """
    features = materialize(documents.select("doc_id", features_of("text").alias("features")))
    model = train(features, labels)
    return features.withColumn("score", score_column(documents.sparkSession, model)).select(
        "doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns."""
    features = materialize(documents.select("doc_id", features_of("text").alias("features")))
    model = train(features, labels)
    scored = documents.withColumn("features", features_of("text"))
    return scored.where(score_column(documents.sparkSession, model) >= THRESHOLD).select(documents.columns)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document below ``root``, learned from its labels table."""
    scored = score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
