"""Paged census pull from an open-data service, as a Spark Python data source.

The service serves the census as JSON pages (``$limit``/``$offset``), counts
rows with ``$select=count(*)`` and filters with a ``$where`` clause. The reader
plans one input partition per page, so a 4-million-row pull becomes about 90
independent tasks that executors fetch in parallel (and retry one page at a
time if an executor is lost). A task reads its page piece by piece and never
holds it whole. Pages are cut from one total order, the carrier
key and then the service's own row id, so repeated keys neither get lost nor
doubled between pages. Comparison filters on text columns (the form-date bound
of an incremental pull) are pushed into ``$where``.

Every column is read as text. Without a ``columns`` option the columns are
those that the service's metadata names; other fields are dropped.

Register once per session with :func:`register`, then
``spark.read.format("census_api").option("url", ...).load()``.
"""

from __future__ import annotations

import io
import json
import urllib.parse
import urllib.request
from collections.abc import Iterator
from itertools import islice
from typing import TextIO

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, InputPartition,
    LessThan, LessThanOrEqual,
)
from pyspark.sql.types import StringType, StructField, StructType

PAGE_ROWS = 50_000
BATCH_ROWS = 1_000
PIECE_CHARS = 1 << 16
PAGE_ORDER = "dot_number,:id"
PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"

OPERATORS = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}


def _clause(f: Filter) -> str:
    value = f.value.replace("'", "''")
    return f"{f.attribute[0]} {OPERATORS[type(f)]} '{value}'"


def _open(url: str, token: str | None) -> TextIO:
    req = urllib.request.Request(url, headers={"X-App-Token": token} if token else {})
    return io.TextIOWrapper(urllib.request.urlopen(req, timeout=120), encoding="utf-8")


def _get_json(url: str, token: str | None):
    with _open(url, token) as reply:
        return json.load(reply)


def array_rows(reply: TextIO) -> Iterator[dict]:
    """The objects of a JSON array, each as soon as it has arrived; an array that is cut off is an error."""
    decoder, text = json.JSONDecoder(), reply.read(PIECE_CHARS).lstrip()
    if not text.startswith("["):
        raise ValueError(f"not a list of rows: {text[:200]}")
    text = text[1:]
    while not (text := text.lstrip(" \t\r\n,")).startswith("]"):
        try:
            row, end = decoder.raw_decode(text)
        except json.JSONDecodeError:
            piece = reply.read(PIECE_CHARS)
            if not piece:
                raise
            text += piece
        else:
            yield row
            text = text[end:]


def metadata_columns(metadata: dict) -> list[str]:
    """Column names in a dataset's metadata, without the service's own (``:id``, ...)."""
    return [c["fieldName"] for c in metadata["columns"] if not c["fieldName"].startswith(":")]


class CensusPage(InputPartition):
    def __init__(self, offset: int):
        super().__init__(offset)
        self.offset = offset


class CensusApiReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.url = options["url"]
        self.page_rows = int(options.get("page_rows", PAGE_ROWS))
        self.order = options.get("order", PAGE_ORDER)
        self.token = options.get("app_token")
        self.where = [options["where"]] if options.get("where") else []
        self.pushed: list[Filter] = []
        self.columns = [f.name for f in schema.fields]

    def pushFilters(self, filters: list[Filter]):
        for f in filters:
            if (type(f) in OPERATORS and len(f.attribute) == 1 and f.attribute[0] in self.columns
                    and isinstance(f.value, str)):
                self.pushed.append(f)
            else:
                yield f

    def query(self, **params) -> str:
        """Address of a request for the wanted rows."""
        where = " AND ".join([*self.where, *map(_clause, self.pushed)])
        if where:
            params["$where"] = where
        return self.url + "?" + urllib.parse.urlencode(params)

    def count_rows(self) -> int:
        return int(_get_json(self.query(**{"$select": "count(*)"}), self.token)[0]["count"])

    def fetch_page(self, offset: int) -> Iterator[dict]:
        url = self.query(**{"$limit": self.page_rows, "$offset": offset, "$order": self.order})
        with _open(url, self.token) as reply:
            yield from array_rows(reply)

    def partitions(self):
        return [CensusPage(offset) for offset in range(0, max(self.count_rows(), 1), self.page_rows)]

    def read(self, partition: CensusPage) -> Iterator[pa.RecordBatch]:
        page = iter(self.fetch_page(partition.offset))
        while rows := list(islice(page, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if row.get(c) is None else str(row[c]) for row in rows], pa.string()) for c in self.columns],
                self.columns)


class CensusApiDataSource(DataSource):
    """``census_api`` format: options ``url``, ``columns`` (comma list) or ``metadata_url``,
    ``page_rows``, ``order``, ``where`` and ``app_token``."""

    @classmethod
    def name(cls) -> str:
        return "census_api"

    def schema(self):
        if "columns" in self.options:
            names = [c.strip() for c in self.options["columns"].split(",") if c.strip()]
        else:
            names = metadata_columns(_get_json(self.options["metadata_url"], self.options.get("app_token")))
        return StructType([StructField(c, StringType()) for c in names])

    def reader(self, schema: StructType) -> DataSourceReader:
        return CensusApiReader(dict(self.options), schema)


def register(spark: SparkSession, source: type[DataSource] = CensusApiDataSource) -> None:
    """Make the format of ``source`` available and let it receive pushed filters."""
    spark.dataSource.register(source)
    spark.conf.set(PUSHDOWN_CONF, "true")
