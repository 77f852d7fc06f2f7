"""Header CSV census files: write them like the open-data export and read them
back as all-text rows.

Fields holding separators, quotes or line breaks are quoted with doubled
quotes; leading and trailing white space is kept. Reading uses a fixed
all-string schema (no inference), multi-line records and drops rows that do
not parse instead of failing the job. Multi-line parsing also keeps the
malformed-row check whole-row, so column pruning cannot let a bad row through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lienlens.schema import CENSUS_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
}


def write_census_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write header CSV files (an empty frame still gets a header)."""
    (df.write.mode(mode).options(**_CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_census_csv(spark: SparkSession, path: str, schema: T.StructType = CENSUS_SCHEMA) -> DataFrame:
    """Read census CSV files with every column as text, skipping malformed rows."""
    return (spark.read.options(**_CSV_OPTIONS).schema(schema)
            .option("mode", "DROPMALFORMED").option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
