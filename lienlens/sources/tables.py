"""Readers for the landed Parquet tables.

Each table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of part
files). Reads are lazy, so later filters and column choices reach the scan as
pushed filters and a pruned read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "census_raw", "census_delta", "pull_state", "scrape_log", "ucc_filings",
    "registry_responses", "lien_extract", "priority_snapshots",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(base_dir, name))


def census_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "census_raw")


def census_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "census_delta")


def pull_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pull_state")


def scrape_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scrape_log")


def ucc_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ucc_filings")


def registry_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "registry_responses")


def lien_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lien_extract")


def priority_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "priority_snapshots")
