"""Registry jobs: flatten landed replies, label and score lookups, link
registry debtors to carriers, and merge lookups into the log and filings.

The lookup log and the filings are stored together in buckets of the carrier:
one commit brings a batch into both, so a reader never sees one table without the
other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.functions.dates import iso_to_mdy
from lienlens.functions.numbers import pct_half_even
from lienlens.functions.text import is_blank, match_key, py_strip, split_last, standardize_name
from lienlens.operators import registry as rg
from lienlens.operators.census import active_raw, latest_typed
from lienlens.plans.common import sql_active_raw, sql_latest, sql_name, sql_strip
from lienlens.plans.reports import classify_sql
from lienlens.schema import FILING_COLUMNS
from lienlens.session import new_work_dir, write_once
from lienlens.sources import tables

LOOKUP_BUCKETS = 8


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return rg.landed(tables.registry_responses(spark, base_dir))


# ------------------------------------------------------------------ flattening


def flatten_fl_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return rg.flatten_fl_search(_responses(spark, base_dir)).select(
        "run_id", "dot_number", "pos", "ucc_number", "status", "address")


def flatten_fl_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    return rg.flatten_fl_detail(_responses(spark, base_dir))


def flatten_ca_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return rg.flatten_ca_search(_responses(spark, base_dir)).drop("legal_name_searched", "scraped_at", "page_place")


def dedupe_search_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    hits = rg.dedupe_search_hits(rg.flatten_fl_search(_responses(spark, base_dir)))
    return hits.select("run_id", "dot_number", "ucc_number", "pos", "status")


def filing_detail_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    resp = _responses(spark, base_dir)
    enriched = rg.filing_detail_enrich(rg.dedupe_search_hits(rg.flatten_fl_search(resp)),
                                       rg.flatten_fl_detail(resp))
    return enriched.drop("pos")


def format_filing_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry ISO file dates rewritten as MM/DD/YYYY (no time-zone shift)."""
    parsed = _responses(spark, base_dir).where("valid AND fl_detail IS NOT NULL").select(
        "run_id", "dot_number", "ucc_number", "scraped_at", F.col("fl_detail.payload.fileDate").alias("file_date"))
    one = parsed.groupBy("run_id", "dot_number", "ucc_number").agg(
        F.max(F.struct("scraped_at", "file_date")).getField("file_date").alias("file_date"))
    return one.select("*", iso_to_mdy("file_date").alias("file_mdy"))


# ------------------------------------------------------------------ lookups


# ------------------------------------------------------------------ linkage


def registry_name_match(spark: SparkSession, base_dir: str) -> DataFrame:
    cands = rg.registry_name_match(rg.flatten_ca_search(_responses(spark, base_dir)))
    return cands.select("run_id", "dot_number", "record_id", "ucc_number").distinct()


def split_party_location(spark: SparkSession, base_dir: str) -> DataFrame:
    le = tables.lien_extract(spark, base_dir)
    name, location = split_last(F.col("title"))
    return le.select("record_num", "title", name.alias("name"), location.alias("location"))


def _filing_number(c: str) -> F.Column:
    return F.regexp_replace(F.upper(py_strip(c)), "^U", "")


def filing_number_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored filings matched to bulk-extract records by number, ignoring a leading U."""
    f = tables.ucc_filings(spark, base_dir).select("id", _filing_number("ucc_number").alias("num"))
    le = tables.lien_extract(spark, base_dir).select("record_num", _filing_number("record_num").alias("num"))
    f = f.where(F.col("num") != "")
    le = le.where(F.col("num") != "")
    return f.join(le, "num", "inner").select("id", "record_num").distinct()


def registry_exact_lookup(spark: SparkSession, base_dir: str, state: str = "FL") -> DataFrame:
    """FL carriers paired with the FL search hits whose debtor name equals theirs."""
    raw = tables.census_raw(spark, base_dir)
    carriers = latest_typed(active_raw(raw, [state]), ["legal_name"]).select(
        "dot_number", standardize_name("legal_name").alias("key"))
    hits = rg.flatten_fl_search(_responses(spark, base_dir)).where(~is_blank("ucc_number")).select(
        standardize_name("debtor_name").alias("key"), "ucc_number").distinct()
    return carriers.join(hits, "key", "left").select("dot_number", "ucc_number").distinct()


def lien_title_keys(extract: DataFrame) -> DataFrame:
    """(record_num, key) for every debtor title of the bulk extract; empty keys dropped."""
    titles = extract.select("record_num", "status", F.explode(rg._as_list(F.col("title"))).alias("t"))
    keyed = titles.select("record_num", "status", match_key(split_last(F.col("t"))[0]).alias("key"))
    return keyed.where(F.col("key") != "").distinct()


def bulk_registry_linkage(spark: SparkSession, base_dir: str, state: str = "CA") -> DataFrame:
    """Carriers of a state linked to bulk-extract liens by normalized debtor name.

    An exact equi-join on the name key, never a substring match: carriers that
    share a name all get the lien, and a generic name's many liens are spread
    by the adaptive skew-join handling.
    """
    raw = tables.census_raw(spark, base_dir)
    carriers = latest_typed(active_raw(raw, [state]), ["legal_name"]).select(
        "dot_number", match_key("legal_name").alias("key")).where(F.col("key") != "")
    liens = lien_title_keys(tables.lien_extract(spark, base_dir))
    j = carriers.join(liens, "key", "inner")
    return j.select("dot_number", "record_num", F.lower(py_strip("status")).alias("status"))


# ------------------------------------------------------------------ scoped filings


def filings_for_state(spark: SparkSession, base_dir: str, state: str = "CA") -> DataFrame:
    """Stored filings of a state's carriers (scope follows the carrier, not the registry)."""
    raw = tables.census_raw(spark, base_dir)
    carriers = latest_typed(active_raw(raw, [state]), []).select("dot_number")
    f = tables.ucc_filings(spark, base_dir).join(carriers, "dot_number", "left_semi")
    return f.select(*[F.coalesce(F.col(c), F.lit(0)).cast("smallint").alias(c) if c == "match_found"
                      else F.col(c) for c in FILING_COLUMNS])


def replace_state_rows(filings: DataFrame, raw: DataFrame, new: DataFrame, state: str) -> DataFrame:
    """Filings with one state's rows replaced by ``new``; every other state unchanged."""
    in_state = raw.where(py_strip("phy_state") == state).select("dot_number")
    old = filings.join(in_state, "dot_number", "left_anti")
    return old.select(*FILING_COLUMNS).unionByName(new.select(*FILING_COLUMNS))


def replace_state(spark: SparkSession, base_dir: str, state: str = "CA",
                  out_dir: str | None = None) -> DataFrame:
    """Replace one state's stored filings with a fresh set and write a new version."""
    raw = tables.census_raw(spark, base_dir)
    filings = tables.ucc_filings(spark, base_dir)
    in_state = raw.where(py_strip("phy_state") == state).select("dot_number")
    fresh = filings.join(in_state, "dot_number", "left_semi").where(F.col("state_registry") == state)
    result = replace_state_rows(filings, raw, fresh, state)
    root = out_dir or new_work_dir(spark, "replace_state")
    path = os.path.join(root, "ucc_filings")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*FILING_COLUMNS)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the registry jobs that read the stored tables or FL
# search replies (default state CA for the scoped jobs).



def _split_sql(x: str, part: int) -> str:
    if part == 1:
        return (f"CASE WHEN contains({x}, ' - ') THEN regexp_extract({x}, '(?s)^(.*) - (.*)$', 1) "
                f"ELSE {x} END")
    return (f"CASE WHEN contains({x}, ' - ') THEN regexp_extract({x}, '(?s)^(.*) - (.*)$', 2) "
            f"ELSE '' END")


def _key_sql(x: str) -> str:
    return f"coalesce(trim(regexp_replace(upper({x}), '[^A-Z0-9]+', ' ', 'g')), '')"


SPLIT_TITLES_SQL = (f"SELECT record_num, title, {_split_sql('title', 1)} AS name, "
                    f"coalesce({_split_sql('title', 2)}, '') AS location FROM lien_extract")

LENDER_CLASSES_SQL = (f"SELECT sec_party, {classify_sql('sec_party')} AS party_type "
                      f"FROM (SELECT DISTINCT sec_party FROM lien_extract WHERE sec_party IS NOT NULL)")

_NUM = "regexp_replace(upper({x}), '^U', '')"
FILING_NUMBER_MATCH_SQL = f"""
SELECT DISTINCT f.id, e.record_num
FROM (SELECT id, {_NUM.format(x=sql_strip('ucc_number'))} AS num FROM ucc_filings) f
JOIN (SELECT record_num, {_NUM.format(x=sql_strip('record_num'))} AS num FROM lien_extract) e USING (num)
WHERE num <> ''
"""

_ACTIVE = f"coalesce(lower({sql_strip('filing_status')}) IN ('filed', 'active'), false)"
STAMPED_PRIORITY_SQL = f"""
WITH f AS (SELECT * FROM ucc_filings WHERE match_found = 1),
g AS (SELECT dot_number, state_registry, count(*) AS n, count(*) FILTER (WHERE {_ACTIVE}) AS n_active,
             min(days_to_expiry) FILTER (WHERE {_ACTIVE}) AS d
      FROM f GROUP BY dot_number, state_registry)
SELECT f.id, f.dot_number,
       CASE WHEN n = 0 THEN 'P1' WHEN n_active = 0 THEN 'P2a' WHEN d IS NULL THEN 'P4'
            WHEN d <= 30 THEN 'P2b' WHEN d <= 60 THEN 'P2c' WHEN d <= 365 THEN 'P3' ELSE 'P4' END AS priority
FROM f JOIN g ON f.dot_number = g.dot_number AND f.state_registry IS NOT DISTINCT FROM g.state_registry
"""

_CA_KEYS = f"SELECT dot_number FROM ({sql_latest(sql_active_raw('census_raw', ('CA',)))})"
_FILING_COLS = ", ".join(FILING_COLUMNS)

STATE_FILINGS_SQL = (f"SELECT * REPLACE (CAST(coalesce(match_found, 0) AS SMALLINT) AS match_found) "
                     f"FROM ucc_filings WHERE dot_number IN ({_CA_KEYS})")

_IN_CA = f"SELECT DISTINCT dot_number FROM census_raw WHERE {sql_strip('phy_state')} = 'CA'"
REPLACED_STATE_SQL = f"""
SELECT {_FILING_COLS} FROM ucc_filings WHERE dot_number NOT IN ({_IN_CA})
UNION ALL
SELECT {_FILING_COLS} FROM ucc_filings WHERE dot_number IN ({_IN_CA}) AND state_registry = 'CA'
"""

BULK_LINKAGE_SQL = f"""
WITH c AS (SELECT dot_number, {_key_sql(sql_name('legal_name'))} AS key
           FROM ({sql_latest(sql_active_raw('census_raw', ('CA',)))})),
t AS (SELECT record_num, status,
             unnest(CASE WHEN title IS NULL THEN []::VARCHAR[]
                         WHEN starts_with(ltrim(title), '[') AND json_valid(title)
                              AND json_type(title) = 'ARRAY' THEN CAST(title AS JSON)::VARCHAR[]
                         ELSE [title] END) AS title1
      FROM lien_extract),
k AS (SELECT DISTINCT record_num, status, {_key_sql(_split_sql('title1', 1))} AS key FROM t)
SELECT DISTINCT c.dot_number, k.record_num, lower({sql_strip('k.status')}) AS status
FROM c JOIN k USING (key) WHERE key <> ''
"""

_FL_SEARCH_JSON = ('{"notOk": "BOOLEAN", "payload": {"debtors": [{"name": "VARCHAR", "uccNumber": "VARCHAR", '
                   '"address": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "zipCode": "VARCHAR", '
                   '"status": "VARCHAR"}]}}')
_FL_HITS = f"""
WITH r AS (SELECT DISTINCT * FROM registry_responses
           WHERE state_registry = 'FL' AND kind = 'search' AND body IS NOT NULL AND json_valid(body)),
j AS (SELECT run_id, dot_number, from_json(body, '{_FL_SEARCH_JSON}') AS js FROM r),
ok AS (SELECT * FROM j WHERE NOT coalesce(js.notOk, false)),
h AS (SELECT run_id, dot_number, unnest(js.payload.debtors) AS d,
             generate_subscripts(js.payload.debtors, 1) - 1 AS pos FROM ok)
SELECT run_id, dot_number, CAST(pos AS INTEGER) AS pos, d.uccNumber AS ucc_number, d.status AS status,
       left(concat_ws(', ', nullif(d.address, ''), nullif(d.city, ''), nullif(d.state, ''),
                      nullif(d.zipCode, '')), 300) AS address, d.name AS debtor_name
FROM h
"""

FL_SEARCH_HITS_SQL = f"SELECT run_id, dot_number, pos, ucc_number, status, address FROM ({_FL_HITS})"

FIRST_HITS_SQL = f"""
SELECT run_id, dot_number, ucc_number, pos, status FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, dot_number, ucc_number ORDER BY pos) AS rn
  FROM ({_FL_HITS}) WHERE coalesce({sql_strip('ucc_number')}, '') <> '')
WHERE rn = 1
"""

EXACT_LOOKUP_SQL = f"""
WITH c AS (SELECT dot_number, {sql_name(sql_name('legal_name'))} AS key
           FROM ({sql_latest(sql_active_raw('census_raw', ('FL',)))})),
h AS (SELECT DISTINCT {sql_name('debtor_name')} AS key, ucc_number FROM ({_FL_HITS})
      WHERE coalesce({sql_strip('ucc_number')}, '') <> '')
SELECT DISTINCT c.dot_number, h.ucc_number FROM c LEFT JOIN h USING (key)
"""

_FL_DETAIL_ROWS = """
SELECT DISTINCT * FROM registry_responses
WHERE state_registry = 'FL' AND kind = 'detail' AND body IS NOT NULL AND json_valid(body)
"""


def _iso_mdy_sql(x: str) -> str:
    head = f"left({sql_strip(x)}, 10)"
    return (f"coalesce(strftime(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_strptime({head}, '%Y-%m-%d') END, '%m/%d/%Y'), '')")


FILE_DATES_SQL = f"""
WITH j AS (SELECT run_id, dot_number, ucc_number, scraped_at,
                  json_extract_string(body, '$.payload.fileDate') AS file_date FROM ({_FL_DETAIL_ROWS})),
one AS (SELECT run_id, dot_number, ucc_number, arg_max_null(file_date, (scraped_at, file_date)) AS file_date
        FROM j GROUP BY run_id, dot_number, ucc_number)
SELECT run_id, dot_number, ucc_number, file_date, {_iso_mdy_sql('file_date')} AS file_mdy FROM one
"""

_FL_DETAIL_JSON = ('{"notOk": "BOOLEAN", "payload": {"status": "VARCHAR", "fileDate": "VARCHAR", '
                   '"expirationDate": "VARCHAR", "documentType": "VARCHAR", "secureds": [{"name": "VARCHAR", '
                   '"address": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "zipCode": "VARCHAR"}]}}')

FL_DETAILS_SQL = f"""
WITH j AS (SELECT run_id, dot_number, ucc_number, scraped_at, from_json(body, '{_FL_DETAIL_JSON}') AS js
           FROM ({_FL_DETAIL_ROWS})),
d AS (SELECT run_id, dot_number, ucc_number, scraped_at, js.payload AS p, js.payload.secureds[1] AS s
      FROM j WHERE NOT coalesce(js.notOk, false)),
v AS (SELECT run_id, dot_number, ucc_number, scraped_at,
             {_iso_mdy_sql('p.fileDate')} AS date_filed, {_iso_mdy_sql('p.expirationDate')} AS expires_date,
             p.documentType AS filing_type, p.status AS status, s.name AS secured_party,
             left(concat_ws(', ', nullif(CASE WHEN contains(s.address, ' / ')
                                              THEN s.address[1:strpos(s.address, ' / ') - 1]
                                              ELSE s.address END, ''),
                            nullif(s.city, ''), nullif(s.state, ''), nullif(s.zipCode, '')), 300) AS party_addr
      FROM d)
SELECT run_id, dot_number, ucc_number,
       arg_max_null(date_filed, (scraped_at, date_filed, expires_date, filing_type, status, secured_party, party_addr)) AS date_filed,
       arg_max_null(expires_date, (scraped_at, date_filed, expires_date, filing_type, status, secured_party, party_addr)) AS expires_date,
       arg_max_null(filing_type, (scraped_at, date_filed, expires_date, filing_type, status, secured_party, party_addr)) AS filing_type,
       arg_max_null(status, (scraped_at, date_filed, expires_date, filing_type, status, secured_party, party_addr)) AS status,
       arg_max_null(secured_party, (scraped_at, date_filed, expires_date, filing_type, status, secured_party, party_addr)) AS secured_party,
       arg_max_null(party_addr, (scraped_at, date_filed, expires_date, filing_type, status, secured_party, party_addr)) AS party_addr
FROM v GROUP BY run_id, dot_number, ucc_number
"""


def _list_sql(v: str) -> str:
    """A JSON value as a list of text: a list as is, NULL as empty, anything else as one item."""
    return (f"CASE WHEN {v} IS NULL OR json_type({v}) = 'NULL' THEN []::VARCHAR[] "
            f"WHEN json_type({v}) = 'ARRAY' THEN CAST({v} AS VARCHAR[]) "
            f"ELSE [json_extract_string({v}, '$')] END")


CA_CANDIDATES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM registry_responses
           WHERE state_registry = 'CA' AND kind = 'search' AND body IS NOT NULL AND json_valid(body)),
e AS (SELECT run_id, dot_number, page_offset,
             unnest(map_entries(from_json(body, '{{"rows": "MAP(VARCHAR, JSON)"}}').rows)) AS kv FROM r),
x AS (SELECT run_id, dot_number, page_offset, kv.key AS record_id, kv.value AS v,
             ({_list_sql("(kv.value->'SEC_PARTY')")})[1] AS party FROM e)
SELECT run_id, dot_number, page_offset, record_id, v->>'RECORD_NUM' AS ucc_number,
       {_list_sql("(v->'TITLE')")} AS titles,
       {_split_sql('party', 1)} AS party_name, coalesce({_split_sql('party', 2)}, '') AS party_location,
       v->>'FILING_DATE' AS filing_date, v->>'LAPSE_DATE' AS lapse_date, v->>'STATUS' AS status,
       CASE WHEN coalesce({sql_strip("v->>'RECORD_TYPE'")}, '') = '' THEN 'UCC'
            ELSE v->>'RECORD_TYPE' END AS record_type
FROM x
"""

_SEARCHED_KEY = _key_sql("legal_name_searched")
CA_NAME_MATCHES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM registry_responses
           WHERE state_registry = 'CA' AND kind = 'search' AND body IS NOT NULL AND json_valid(body)),
e AS (SELECT run_id, dot_number, legal_name_searched,
             unnest(map_entries(from_json(body, '{{"rows": "MAP(VARCHAR, JSON)"}}').rows)) AS kv FROM r),
x AS (SELECT run_id, dot_number, legal_name_searched, kv.key AS record_id,
             kv.value->>'RECORD_NUM' AS ucc_number, {_list_sql("(kv.value->'TITLE')")} AS titles FROM e)
SELECT DISTINCT run_id, dot_number, record_id, ucc_number FROM x
WHERE {_SEARCHED_KEY} <> ''
  AND list_contains(list_transform(titles, lambda t: {_key_sql(_split_sql('t', 1))}), {_SEARCHED_KEY})
"""
