"""The text operators applied to whole tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import (
    archives,
    byte_pairs,
    contamination,
    copy_groups,
    licenses,
    line_dedup,
    line_quality,
    phrases,
    quality_rules,
    toxicity,
    url_filter,
)
from rollcall.llm import near_duplicates as duplicates
from rollcall.llm.common import table


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and their decoded bytes."""
    return byte_pairs.token_digests(table(spark, tables_dir, "documents"), byte_pairs.read_vocabulary())


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination.contamination_report(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return line_quality.quality_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for every page's address."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that others share."""
    return line_dedup.line_report(table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule failures and verdict of every document."""
    return quality_rules.quality_report(table(spark, tables_dir, "documents"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    return licenses.license_report(table(spark, tables_dir, "documents"))


def capture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    return archives.capture_report(table(spark, tables_dir, "pages"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document."""
    return copy_groups.near_copies(table(spark, tables_dir, "documents"))


def phrase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
