"""Pages of the census service, read piece by piece."""

import io
import json

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from lienlens.sources import census_api
from lienlens.sources.census_api import CensusApiReader, CensusPage, array_rows

ROWS = [{"dot_number": str(k), "legal_name": 'A "[{,}]" é' * (k % 7)} for k in range(2_500)]


def test_rows_arrive_one_by_one_and_a_cut_page_fails(monkeypatch):
    monkeypatch.setattr(census_api, "PIECE_CHARS", 37)
    text = json.dumps(ROWS[:60], ensure_ascii=False).replace("}, {", "}\n,{")
    assert list(array_rows(io.StringIO(text))) == ROWS[:60]
    assert list(array_rows(io.StringIO(" [ ]\n"))) == []
    with pytest.raises(json.JSONDecodeError):
        list(array_rows(io.StringIO(text[:-1])))
    with pytest.raises(ValueError):
        list(array_rows(io.StringIO('{"error": true}')))


def test_a_page_is_sent_in_small_batches(monkeypatch):
    monkeypatch.setattr(census_api, "_open", lambda url, token: io.StringIO(json.dumps(ROWS)))
    schema = StructType([StructField(name, StringType()) for name in ("dot_number", "legal_name", "phone")])
    batches = list(CensusApiReader({"url": "page"}, schema).read(CensusPage(0)))
    assert [batch.num_rows for batch in batches] == [1_000, 1_000, 500]
    assert [row for batch in batches for row in batch.to_pylist()] == [row | {"phone": None} for row in ROWS]
