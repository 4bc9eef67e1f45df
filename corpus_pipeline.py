"""From raw documents to tokens: the stages of a training corpus, each written before the next.

``run(spark, tables_dir)`` applies ``STAGES`` to the table ``documents``.  Every stage
takes the session, the documents its predecessor kept, and the tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import byte_pairs, contamination, line_dedup, line_quality, near_duplicates
from rollcall.llm.common import table
from rollcall.session import materialize


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents of low quality."""
    return line_quality.good_documents(documents, table(spark, tables_dir, "labels"))


def drop_shared_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that several documents share from all but one; ``n_chars`` follows the text."""
    cleaned = line_dedup.dedup_lines(documents)
    text = F.col(f"{cleaned.columns[-1]}.text")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cleaned.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in documents.columns])


def keep_one_of_each(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(documents)


def drop_benchmark(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that hold benchmark passages."""
    return contamination.without_benchmark(documents, table(spark, tables_dir, "benchmark"))


def to_tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return documents.select("doc_id", byte_pairs.encode(F.col("text"), byte_pairs.read_vocabulary()).alias("ids"))


STAGES = [
    ("quality", keep_good),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of all documents that every stage keeps."""
    documents = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        documents = materialize(stage(spark, documents, tables_dir))
    return documents
