"""Publish the master and the stored filings as one new version.

Every published table is one folder with a part for each version. A reader's
view shows the part of the newest version in the table of commits:

1. every table of the version (master, filings and the serving aggregates) is
   written and its partitions and statistics are brought up to date; no view
   shows it yet;
2. one row is added to the table of commits, which switches all views at once.

If anything before the commit fails, the views stay on the previous version.
:func:`current_version` and :func:`read_published` need only the files, so a
reader in another session finds the same version. A session that has read the
views before another one publishes sees the new version after ``REFRESH TABLE``
on the table of commits.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.plans import reports
from lienlens.plans.common import master
from lienlens.schema import FILING_COLUMNS
from lienlens.session import CHECKPOINT_CONF, ensure_checkpoint_dir
from lienlens.sources import tables

COMMITS = "commits"
VERSION = "version"
PARTITION_COLUMNS = {"master": "phy_state", "ucc_filings": "state_registry"}


def publish_root(spark: SparkSession) -> str:
    """Default home of published versions: under the shared checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "lienlens", "published")


def _new_version_name(now: dt.datetime | None = None) -> str:
    stamp = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Name of the newest committed version under ``root`` (None when there is none)."""
    try:
        commits = spark.read.parquet(os.path.join(root, COMMITS))
    except AnalysisException:
        return None
    return commits.agg(F.max(VERSION)).first()[0]


def _part(root: str, name: str, version: str) -> str:
    return os.path.join(root, name, f"{VERSION}={version}")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the newest committed version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(_part(root, name, version))


def _catalog_name(name: str, root: str) -> str:
    """Catalog name of a table with all its versions; roots do not share tables."""
    return f"{name}_versions_{hashlib.sha256(root.encode()).hexdigest()[:12]}"


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def _register(spark: SparkSession, root: str, name: str) -> None:
    """Bring the catalog's partitions and statistics of one table up to date."""
    table = _catalog_name(name, root)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{os.path.join(root, name)}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")


def _commit(spark: SparkSession, root: str, version: str) -> None:
    """Add the version to the table of commits: the one step that readers notice."""
    row = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc).isoformat())],
                                f"{VERSION} string, committed_at string")
    path, table = os.path.join(root, COMMITS), _catalog_name(COMMITS, root)
    row.coalesce(1).write.mode("append").parquet(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {table}")


def _define_view(spark: SparkSession, root: str, name: str, prefix: str = "") -> None:
    """The view of a table; its text is the same for every version."""
    newest = f"SELECT max({VERSION}) FROM {_catalog_name(COMMITS, root)}"
    spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS SELECT * EXCEPT ({VERSION}) FROM {_catalog_name(name, root)} "
              f"WHERE {VERSION} = ({newest})")


def publish(spark: SparkSession, master_rows: DataFrame, filings: DataFrame, root: str,
            aggregates: Callable[[DataFrame, DataFrame], dict[str, DataFrame]]) -> str:
    """Write one version (duplicate keys dropped) and commit it, which switches the views to it.

    ``aggregates`` derives the serving tables from the master and filings as
    written, so every table of a version describes the same rows.
    """
    version = _new_version_name()
    # A key repeated by an upstream fault keeps one row.
    one_master = master_rows.dropDuplicates(["dot_number"])
    one_filing = filings.dropDuplicates(["id"]).select(*FILING_COLUMNS)
    _write(one_master, _part(root, "master", version), PARTITION_COLUMNS["master"])
    _write(one_filing, _part(root, "ucc_filings", version), PARTITION_COLUMNS["ucc_filings"])
    aggs = aggregates(spark.read.parquet(_part(root, "master", version)),
                      spark.read.parquet(_part(root, "ucc_filings", version)))
    for name, agg in aggs.items():
        _write(agg, _part(root, name, version))
    _switch_to(spark, root, version, ("master", "ucc_filings", *aggs))
    return version


def publish_tables(spark: SparkSession, frames: dict[str, DataFrame], root: str, view_prefix: str = "") -> str:
    """Write tables as one version under a root of their own and commit it; a failed write leaves the version before."""
    version = _new_version_name()
    for name, frame in frames.items():
        _write(frame, _part(root, name, version))
    _switch_to(spark, root, version, tuple(frames), view_prefix)
    return version


def _switch_to(spark: SparkSession, root: str, version: str, names: tuple[str, ...], view_prefix: str = "") -> None:
    for name in names:
        _register(spark, root, name)
    _commit(spark, root, version)
    for name in names:
        _define_view(spark, root, name, view_prefix)


def serving_aggregates(published_master: DataFrame,
                       published_filings: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's pre-computed tables over one published version."""
    return {
        "priority_counts": published_master.groupBy("priority").agg(
            F.count(F.lit(1)).cast("bigint").alias("n")),
        "state_counts": published_master.groupBy("phy_state").agg(
            F.count(F.lit(1)).cast("bigint").alias("n")),
        "top_parties": reports.top_parties_of(published_filings),
        "secured_parties": reports.secured_parties_of(published_filings),
    }


def master_publish(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the master, publish it with the filings as a new version, return its priority counts."""
    root = root or publish_root(spark)
    m = master(spark, base_dir, full=True, as_of=None)

    def aggregates(written_master: DataFrame, written_filings: DataFrame) -> dict[str, DataFrame]:
        # Coverage needs the lookup log, read from the same tables the master came from.
        return {**serving_aggregates(written_master, written_filings),
                "coverage_by_state": reports.coverage_by_state(spark, base_dir)}

    version = publish(spark, m, tables.ucc_filings(spark, base_dir), root, aggregates)
    return spark.read.parquet(_part(root, "priority_counts", version))


def jdbc_bulk_load(spark: SparkSession, base_dir: str, url: str | None = None,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Bulk-load the master and the filings into a SQL database (a dry run without ``url``).

    Returns, per table and text column, the rows, NULLs and empty values sent,
    so the load can be checked against the same counts in the database.
    """
    from lienlens.sources.jdbc import load_master_and_filings
    m = master(spark, base_dir, full=True, as_of=None)
    return load_master_and_filings(spark, m, tables.ucc_filings(spark, base_dir), url, properties)
