"""Shared building blocks of the runnable jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lienlens.operators.census import COVERED_STATES, carriers_from_census
from lienlens.operators.master import AS_OF, COVERED_REGISTRIES, build_master, with_live_days
from lienlens.sources import tables

# Carrier columns every master-based job needs.
MASTER_BASE_COLUMNS = ["dot_number", "legal_name", "phy_state", "power_units", "truck_units"]


def carriers(spark: SparkSession, base_dir: str, columns: Iterable[str] | None = None,
             states: Iterable[str] = COVERED_STATES) -> DataFrame:
    """Typed carriers (active, named, one per carrier) of the full census pull."""
    return carriers_from_census(tables.census_raw(spark, base_dir), states, columns)


def master(spark: SparkSession, base_dir: str, extra_columns: Iterable[str] = (),
           full: bool = False, covered: Iterable[str] = COVERED_REGISTRIES,
           as_of: dt.date | str | None = AS_OF) -> DataFrame:
    """Master rows; only the carrier columns a job needs are read unless ``full``.

    With ``as_of`` the live ``days`` column is added.
    """
    cols = None if full else list(dict.fromkeys([*MASTER_BASE_COLUMNS, *extra_columns]))
    m = build_master(carriers(spark, base_dir, cols), tables.scrape_log(spark, base_dir),
                     tables.ucc_filings(spark, base_dir), covered)
    return with_live_days(m, as_of) if as_of is not None else m


# ---------------------------------------------------------------- DuckDB statements
# DuckDB SQL stating what the jobs compute, over the landed tables registered as
# views under their names. Tests compare each job with its statement.

# Python's whitespace set as an RE2 class (what ``str.strip`` removes).
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_name(x: str) -> str:
    return f"coalesce({sql_strip(f'regexp_replace(upper({x}), {chr(39)}{_WS}+{chr(39)}, {chr(39)} {chr(39)}, {chr(39)}g{chr(39)})')}, '')"


def sql_lenient(x: str) -> str:
    s = sql_strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST(regexp_replace(regexp_replace({s}, '\\..*$', ''), '^([+-]?)$', '0') AS BIGINT) "
            f"WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[eE][+-]?[0-9]+') "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END")


def sql_text(x: str) -> str:
    return f"CASE WHEN {x} <> '' THEN {sql_strip(x)} END"


def sql_mdy(x: str) -> str:
    s = sql_strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN TRY_CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) END")


def sql_active_raw(table: str = "census_raw", states: tuple[str, ...] = ("FL", "CA", "NC")) -> str:
    in_list = ", ".join(f"'{s}'" for s in states)
    return (f"SELECT * FROM {table} WHERE phy_state IN ({in_list}) AND status_code = 'A' "
            f"AND legal_name IS NOT NULL AND {sql_strip('legal_name')} <> ''")


def sql_latest(rows_sql: str) -> str:
    """One row per carrier: greatest stripped form date."""
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY dot_number "
            f"ORDER BY {sql_strip('mcs150_date')} DESC NULLS LAST) AS _rn FROM ({rows_sql})) WHERE _rn = 1")


def sql_typed(column: str) -> str:
    """Typing rule of one carrier column over raw text, aliased to its name."""
    from lienlens.schema import QUANTITY_COLUMNS
    if column in QUANTITY_COLUMNS:
        return f"{sql_lenient(column)} AS {column}"
    if column == "legal_name":
        return f"{sql_name(column)} AS {column}"
    return f"{sql_text(column)} AS {column}"


def sql_typed_carriers(columns: list[str], states: tuple[str, ...] = ("FL", "CA", "NC"),
                       table: str = "census_raw") -> str:
    """Active named carriers of ``table``, newest form per carrier, typed."""
    latest = sql_latest(sql_active_raw(table, states))
    return f"SELECT {', '.join(sql_typed(c) for c in columns)} FROM ({latest})"


def sql_carriers(states: tuple[str, ...] = ("FL", "CA", "NC")) -> str:
    """Typed carriers (the columns the DuckDB statements use)."""
    latest = sql_latest(sql_active_raw("census_raw", states))
    texts = ["dba_name", "phy_state", "status_code", "mcs150_date", "phy_city", "phone", "classdef",
             "add_date", "prior_revoke_flag", "undeliv_phy", "crgo_genfreight", "crgo_produce",
             "crgo_coldfood"]
    qty = ["power_units", "truck_units", "total_drivers", "mcs150_mileage", "owntruck", "owntract",
           "owntrail"]
    cols = ["dot_number", f"{sql_name('legal_name')} AS legal_name"]
    cols += [f"{sql_text(c)} AS {c}" for c in texts]
    cols += [f"{sql_lenient(c)} AS {c}" for c in qty]
    return f"SELECT {', '.join(cols)} FROM ({latest})"


MASTER_ROWS_SQL = f"""
WITH c AS ({sql_carriers()}),
liens AS (
  SELECT *, CASE WHEN lower({sql_strip('filing_status')}) IN ('filed', 'active')
                  AND days_to_expiry IS NOT NULL THEN 0
                 WHEN lower({sql_strip('filing_status')}) IN ('filed', 'active') THEN 1 ELSE 2 END AS tier
  FROM ucc_filings WHERE match_found = 1),
rep AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dot_number ORDER BY tier,
      CASE tier WHEN 0 THEN days_to_expiry WHEN 2 THEN -days_to_expiry END NULLS LAST, id) AS rn
    FROM liens) WHERE rn = 1),
cnt AS (
  SELECT dot_number, count(*) AS n_filings,
         count(*) FILTER (WHERE lower({sql_strip('filing_status')}) = 'filed') AS n_filed,
         count(*) FILTER (WHERE lower({sql_strip('filing_status')}) = 'lapsed') AS n_lapsed
  FROM liens GROUP BY dot_number),
j AS (
  SELECT c.*, l.status AS log_status, l.scraped_at AS log_at, l.error_msg,
         r.id AS rep_id, r.alert_priority, r.ucc_number, r.expires_date, r.days_to_expiry,
         cnt.n_filings, cnt.n_filed, cnt.n_lapsed
  FROM c LEFT JOIN scrape_log l USING (dot_number) LEFT JOIN rep r USING (dot_number)
  LEFT JOIN cnt USING (dot_number)),
m AS (
  SELECT *,
    CASE WHEN log_status = 'error' THEN 'Error' WHEN log_status = 'not_found' THEN 'P1'
         WHEN log_status = 'found' AND rep_id IS NOT NULL THEN coalesce(nullif(alert_priority, ''), 'P4')
         WHEN log_status = 'found' THEN 'Error' ELSE 'Sin datos' END AS priority
  FROM j)
SELECT dot_number, legal_name, phy_state, upper(legal_name) AS search_name,
  CASE WHEN power_units IS NOT NULL AND power_units <> 0 THEN power_units
       WHEN truck_units IS NOT NULL THEN truck_units ELSE 0 END AS units,
  priority,
  CAST(CASE priority WHEN 'P1' THEN 0 WHEN 'P2b' THEN 1 WHEN 'P2c' THEN 2 WHEN 'P2a' THEN 3
       WHEN 'P3' THEN 4 WHEN 'P4' THEN 5 ELSE 9 END AS SMALLINT) AS prio_rank,
  CASE WHEN log_status = 'error' THEN 'Error' WHEN log_status = 'not_found' THEN 'No'
       WHEN log_status = 'found' AND rep_id IS NOT NULL THEN 'Sí'
       WHEN log_status = 'found' THEN 'Error' ELSE 'Sin datos (' || phy_state || ')' END AS ucc_found,
  CAST(coalesce(n_filings, 0) AS INTEGER) AS n_filings,
  nullif(ucc_number, '') AS ucc_number,
  {sql_mdy("nullif(expires_date, '')")} AS expires_date_iso,
  log_at AS scraped_at,
  CASE WHEN log_status = 'error' THEN coalesce(left(error_msg, 200), '')
       WHEN log_status = 'not_found' THEN ''
       WHEN log_status = 'found' AND rep_id IS NOT NULL AND n_filings > 1
         THEN printf('%d filings (%d filed, %d lapsed)', n_filings, n_filed, n_lapsed)
       WHEN log_status = 'found' AND rep_id IS NOT NULL THEN ''
       WHEN log_status = 'found' THEN 'found sin filings en ucc_filings'
       WHEN phy_state IN ('FL', 'CA') THEN '' ELSE phy_state || ' sin scraper UCC' END AS notes,
  CAST(coalesce(CAST(date_diff('day', DATE '2027-01-01', {sql_mdy("nullif(expires_date, '')")}) AS INTEGER),
                days_to_expiry) AS INTEGER) AS days,
  phone, owntruck, owntract, owntrail, mcs150_mileage, add_date, prior_revoke_flag, undeliv_phy,
  mcs150_date, crgo_genfreight, crgo_produce, crgo_coldfood, log_status
FROM m
"""
