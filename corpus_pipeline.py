"""The corpus pipeline: from raw documents to token shards, in stages that are stored one by one.

Each stage takes (spark, docs, root), where ``root`` is the folder of the input tables, works
on all documents that the stage before it kept, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.llm.byte_bpe import default_rank_file, encode_documents
from payrisk.llm.mixing import mixed_documents
from payrisk.llm.near_copies import keep_one_of_each
from payrisk.llm.pii import pseudonymize
from payrisk.llm.quality import keep_good
from payrisk.tables import read_table, run_dir


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, root, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def pseudonyms(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The same documents with pseudonyms in place of personal data."""
    return pseudonymize(docs, key="corpus")


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, ready to be written as training shards."""
    return encode_documents(docs, default_rank_file()).select("doc_id", "source", "lang", "tokens")


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("pseudonyms", pseudonyms),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each one's result is written as
    Parquet in the shared folder and read again by the next."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
