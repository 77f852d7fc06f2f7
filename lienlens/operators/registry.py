"""Landed registry replies to lookups, filings, outcomes and priorities.

A *lookup* is one search of one carrier in one registry during one run:
``(run_id, dot_number, state_registry)``. Its replies land as rows of JSON
text: FL search and detail replies, and CA search pages. :func:`landed` parses
each of them once; every other function takes the parsed replies. Parsing uses
``from_json`` with fixed schemas, so it runs inside the JVM; broken JSON is
detected with ``try_parse_json`` so that a cut-off reply is an error and
never looks like an empty search (which would read as "no lien").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienlens.functions.dates import iso_to_mdy, mdy_to_date, utc_date_of
from lienlens.functions.priority import LOOKUP_ERROR, is_active, priority_from_counts
from lienlens.functions.text import is_blank, join_non_empty, match_key, py_strip, split_last

LOOKUP = ["run_id", "dot_number", "state_registry"]

FL_SEARCH_SCHEMA = (
    "notOk boolean, friendlyMessageSummary string, payload struct<totalExactMatches:int, "
    "debtors:array<struct<rowNumber:bigint, name:string, uccNumber:string, address:string, "
    "city:string, zipCode:string, state:string, status:string>>>"
)
FL_DETAIL_SCHEMA = (
    "notOk boolean, payload struct<uccNumber:string, status:string, fileDate:string, "
    "expirationDate:string, documentType:string, secureds:array<struct<name:string, "
    "address:string, city:string, state:string, zipCode:string>>>"
)
# TITLE and SEC_PARTY arrive as a string or a list; read as text and parsed again.
CA_SEARCH_SCHEMA = (
    "rows map<string, struct<TITLE:string, SEC_PARTY:string, RECORD_NUM:string, "
    "FILING_DATE:string, LAPSE_DATE:string, STATUS:string, RECORD_TYPE:string>>, "
    "edge struct<offset:int, limit:int, total:int>"
)

# Error messages recorded for failed lookups.
MSG_NO_RESPONSE = "no reply"
MSG_API_ERROR = "registry reported an error"
MSG_NAME_TOO_SHORT = "name too short to search (3 characters or more)"
MSG_SEARCH_FAILED = "search failed"
MSG_PAGE_FAILED_PREFIX = "page failed at offset "
MSG_TRUNCATED = "search cut off: 1000 or more candidates, none matching"

CA_MIN_NAME_CHARS = 3
CA_MAX_CANDIDATES = 1000
ERROR_MSG_CHARS = 200
ADDRESS_CHARS = 300


def landed(responses: DataFrame) -> DataFrame:
    """Parsed replies, exact repeats counted once.

    ``body`` gives way to ``valid`` (it is JSON) and to ``fl_search``,
    ``fl_detail`` or ``ca_search`` by the kind of reply. Repeats are told by a
    digest of the body, so its text is never shuffled.
    """
    kept = [c for c in responses.columns if c != "body"]

    def parsed(registry: str, kind: str, schema: str) -> Column:
        return F.when((F.col("state_registry") == registry) & (F.col("kind") == kind), F.from_json("body", schema))

    return responses.select(
        *kept, F.sha2("body", 256).alias("_digest"), F.try_parse_json("body").isNotNull().alias("valid"),
        parsed("FL", "search", FL_SEARCH_SCHEMA).alias("fl_search"),
        parsed("FL", "detail", FL_DETAIL_SCHEMA).alias("fl_detail"),
        parsed("CA", "search", CA_SEARCH_SCHEMA).alias("ca_search"),
    ).dropDuplicates([*kept, "_digest"]).drop("_digest")


def _as_list(text: Column) -> Column:
    """A JSON list of strings parsed to an array; any other text becomes a one-element array."""
    parsed = F.when(F.ltrim(text).startswith("["), F.from_json(text, "array<string>"))
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(
        F.coalesce(parsed, F.array(text)))


# --------------------------------------------------------------------- FL

def _accepted(reply: str) -> Column:
    """The reply is JSON and the registry did not report an error in it."""
    return F.col("valid") & F.col(reply).isNotNull() & ~F.coalesce(F.col(f"{reply}.notOk"), F.lit(False))


def flatten_fl_search(replies: DataFrame) -> DataFrame:
    """One row per debtor hit of valid, successful FL searches (0-based ``pos``)."""
    hits = replies.where(_accepted("fl_search")).select(
        "run_id", "dot_number", "scraped_at", F.posexplode("fl_search.payload.debtors").alias("pos", "d"))
    return hits.select(
        "run_id", "dot_number", F.col("pos").cast("int").alias("pos"),
        F.col("d.uccNumber").alias("ucc_number"), F.col("d.status").alias("status"),
        F.substring(join_non_empty([F.col("d.address"), F.col("d.city"), F.col("d.state"),
                                    F.col("d.zipCode")]), 1, ADDRESS_CHARS).alias("address"),
        F.col("d.name").alias("debtor_name"), "scraped_at",
    )


def dedupe_search_hits(hits: DataFrame) -> DataFrame:
    """Drop blank filing numbers; keep the first hit (smallest ``pos``) per number per lookup.

    Uses a grouped ``min`` over a struct, so a lookup with a huge hit list is
    pre-aggregated on the map side instead of sorted in one task.
    """
    keep = hits.where(~is_blank("ucc_number"))
    rest = [c for c in keep.columns if c not in ("run_id", "dot_number", "ucc_number", "pos")]
    first = F.min(F.struct("pos", *rest)).alias("h")
    return (keep.groupBy("run_id", "dot_number", "ucc_number").agg(first)
            .select("run_id", "dot_number", "ucc_number", "h.*"))


def flatten_fl_detail(replies: DataFrame) -> DataFrame:
    """Detail values per (run_id, dot_number, ucc_number) from valid, successful FL details."""
    p = F.col("fl_detail.payload")
    first_party = F.get(p.getField("secureds"), 0)
    street = F.split(first_party.getField("address"), " / ", 2).getItem(0)
    out = replies.where(_accepted("fl_detail")).select(
        "run_id", "dot_number", "ucc_number", "scraped_at",
        iso_to_mdy(p.getField("fileDate")).alias("date_filed"),
        iso_to_mdy(p.getField("expirationDate")).alias("expires_date"),
        p.getField("documentType").alias("filing_type"),
        p.getField("status").alias("status"),
        first_party.getField("name").alias("secured_party"),
        F.substring(join_non_empty([street, first_party.getField("city"),
                                    first_party.getField("state"),
                                    first_party.getField("zipCode")]), 1,
                    ADDRESS_CHARS).alias("party_addr"),
    )
    # One detail per filing: the latest reply, ties broken by its values.
    rest = [c for c in out.columns if c not in ("run_id", "dot_number", "ucc_number", "scraped_at")]
    latest = F.max(F.struct("scraped_at", *rest)).alias("d")
    return (out.groupBy("run_id", "dot_number", "ucc_number").agg(latest)
            .select("run_id", "dot_number", "ucc_number", *[F.col(f"d.{c}").alias(c) for c in rest]))


def filing_detail_enrich(hits: DataFrame, details: DataFrame) -> DataFrame:
    """Attach detail values to deduplicated hits; non-empty detail values win."""
    d = details.select("run_id", "dot_number", "ucc_number",
                       *[F.col(c).alias(f"d_{c}") for c in details.columns
                         if c not in ("run_id", "dot_number", "ucc_number")],
                       F.lit(True).alias("has_detail"))
    j = hits.join(d, ["run_id", "dot_number", "ucc_number"], "left")

    def detail_or(name: str, fallback: Column) -> Column:
        v = F.col(f"d_{name}")
        return F.when(F.coalesce(v, F.lit("")) != "", v).otherwise(fallback)

    return j.select(
        "run_id", "dot_number", "ucc_number",
        detail_or("status", F.col("status")).alias("status"),
        F.coalesce(F.col("d_date_filed"), F.lit("")).alias("date_filed"),
        F.coalesce(F.col("d_expires_date"), F.lit("")).alias("expires_date"),
        detail_or("filing_type", F.lit("UCC1")).alias("filing_type"),
        F.col("d_secured_party").alias("secured_party"),
        detail_or("party_addr", F.col("address")).alias("party_addr"),
        F.coalesce(F.col("has_detail"), F.lit(False)).alias("has_detail"),
        "pos",
    )


# --------------------------------------------------------------------- CA

def flatten_ca_search(replies: DataFrame) -> DataFrame:
    """One row per candidate entry on every valid CA search page (no de-duplication)."""
    cands = replies.where("valid").select(
        "run_id", "dot_number", "legal_name_searched", "page_offset", "scraped_at",
        F.posexplode("ca_search.rows").alias("page_place", "record_id", "r"))
    party = F.get(_as_list(F.col("r.SEC_PARTY")), 0)
    party_name, party_location = split_last(party)
    rtype = F.col("r.RECORD_TYPE")
    return cands.select(
        "run_id", "dot_number", "page_offset", "page_place", "record_id",
        F.col("r.RECORD_NUM").alias("ucc_number"),
        _as_list(F.col("r.TITLE")).alias("titles"),
        party_name.alias("party_name"), party_location.alias("party_location"),
        F.col("r.FILING_DATE").alias("filing_date"), F.col("r.LAPSE_DATE").alias("lapse_date"),
        F.col("r.STATUS").alias("status"),
        F.when(is_blank(rtype), F.lit("UCC")).otherwise(rtype).alias("record_type"),
        "legal_name_searched", "scraped_at",
    )


def titles_match(titles: Column, name: Column) -> Column:
    """True when any debtor title, minus its ' - CITY, ST' tail, has the name's match key.

    An empty key never matches.
    """
    key = match_key(name)

    def title_key(t: Column) -> Column:
        return match_key(split_last(t)[0])

    return (key != "") & F.exists(titles, lambda t: title_key(t) == key)


def registry_name_match(candidates: DataFrame) -> DataFrame:
    """CA candidates whose debtor title names the searched carrier."""
    return candidates.where(titles_match(F.col("titles"), F.col("legal_name_searched")))


# --------------------------------------------------------------------- lookups

def _lookup_facts(replies: DataFrame) -> DataFrame:
    """One row per lookup: its time (latest reply), the searched name, and what its search replies say."""
    is_search = F.col("kind") == "search"
    refused = F.col("valid") & F.coalesce(F.col("fl_search.notOk"), F.lit(False))
    message = F.coalesce(F.col("fl_search.friendlyMessageSummary"), F.lit(MSG_API_ERROR)).alias("message")
    return replies.groupBy(*LOOKUP).agg(
        F.max("scraped_at").alias("scraped_at"),
        F.max("legal_name_searched").alias("legal_name_searched"),
        F.count_if(is_search).alias("n_searches"),
        F.min(F.when(is_search & ~F.col("valid"), F.coalesce("page_offset", F.lit(0)))).alias("failed_offset"),
        F.min(F.when(refused, F.struct("scraped_at", message))).getField("message").alias("refusal"),
        F.coalesce(F.sum(F.when(F.col("valid") & F.col("ca_search.rows").isNotNull(), F.size("ca_search.rows"))),
                   F.lit(0)).alias("n_candidates"),
    )


def _error_message(n_found: Column) -> Column:
    """Why a lookup failed, from its facts; NULL for one that did not."""
    is_fl, is_ca = F.col("state_registry") == "FL", F.col("state_registry") == "CA"
    name_len = F.length(py_strip(F.coalesce(F.col("legal_name_searched"), F.lit(""))))
    no_search, failed = F.col("n_searches") == 0, F.col("failed_offset")
    return (
        F.when(is_fl & (failed.isNotNull() | no_search), F.lit(MSG_NO_RESPONSE))
        .when(is_fl, F.col("refusal"))
        .when(is_ca & (name_len < CA_MIN_NAME_CHARS), F.lit(MSG_NAME_TOO_SHORT))
        .when(is_ca & (no_search | (failed == 0)), F.lit(MSG_SEARCH_FAILED))
        .when(is_ca & failed.isNotNull(), F.concat(F.lit(MSG_PAGE_FAILED_PREFIX), failed.cast("string")))
        .when(is_ca & (F.col("n_candidates") >= CA_MAX_CANDIDATES) & (n_found == 0), F.lit(MSG_TRUNCATED))
        .when(F.coalesce(~(is_fl | is_ca), F.lit(True)), F.lit(MSG_NO_RESPONSE))
    )
