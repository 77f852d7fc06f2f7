"""What happened to carriers over time: their liens in order, moves between lenders, and changes between pulls.

A carrier's liens can be a large share of all liens, so positions and neighbours come from one global
order that is cut into ranges, and no carrier needs a task or an array of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.functions.dates import mdy_to_date
from lienlens.functions.text import py_strip
from lienlens.operators.master import matched
from lienlens.operators.ordering import with_position
from lienlens.plans.common import sql_mdy, sql_strip
from lienlens.plans.reports import FILING_AGENT_MARK
from lienlens.schema import CENSUS_COLUMNS
from lienlens.session import write_once
from lienlens.sources import tables

KEY = "dot_number"


def filing_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matched lien with its position among its carrier's liens, as one row."""
    filings = tables.ucc_filings(spark, base_dir)
    names = filings.groupBy(KEY).agg(F.min(F.struct("id", "legal_name_searched")).alias("first"))
    liens = write_once(with_position(matched(filings).drop("legal_name_searched"), [F.col(KEY), F.col("id")]), "filing_history")
    firsts = liens.groupBy(KEY).agg(F.min("pos").alias("first_pos")).join(names, KEY)
    return liens.join(firsts, KEY).select(
        "id", KEY, (F.col("pos") - F.col("first_pos") + 1).alias("seq"), F.col("first.legal_name_searched").alias("search_name"),
        "ucc_number", F.col("filing_status").alias("status"), "expires_date", F.col("days_to_expiry").alias("days"),
        F.col("secured_party").alias("party"))


def lender_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often carriers took their next lien from another lender, by pair of lenders."""
    party = F.upper(py_strip("secured_party"))
    liens = matched(tables.ucc_filings(spark, base_dir)).select(
        KEY, "id", mdy_to_date("date_filed").alias("filed"), party.alias("party"))
    liens = liens.where((F.col("party") != "") & ~F.col("party").contains(FILING_AGENT_MARK) & F.col("filed").isNotNull())
    placed = write_once(with_position(liens, [F.col(KEY), F.col("filed"), F.col("id")]), "lender_moves")
    earlier = placed.select(F.col("pos") + 1, F.col(KEY).alias("same"), F.col("party").alias("from_party")).toDF(
        "pos", "same", "from_party")
    moves = placed.join(earlier, "pos").where((F.col(KEY) == F.col("same")) & (F.col("party") != F.col("from_party")))
    return moves.groupBy("from_party", F.col("party").alias("to_party")).agg(
        F.count("*").alias("moves"), F.count_distinct(KEY).alias("carriers"))


def census_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that the incremental pull changes, one row each; a new carrier gives one row with its number."""
    delta = tables.census_delta(spark, base_dir)
    base = tables.census_raw(spark, base_dir).join(delta.select(KEY), KEY, "left_semi")
    old, new = (_newest_values(rows).withColumnRenamed("fields", name) for rows, name in ((base, "old"), (delta, "new")))
    changed = F.filter(F.arrays_zip("old", "new"), lambda x: x["old"]["value"] != x["new"]["value"])
    blank_to_null = [F.nullif(F.col(f"change.{side}.value"), F.lit("")).alias(f"{side}_value") for side in ("old", "new")]
    fields = new.join(old, KEY).select(KEY, F.explode(changed).alias("change")).select(
        KEY, F.col("change.new.name").alias("column"), *blank_to_null)
    added = new.join(old, KEY, "left_anti").select(KEY, F.lit(KEY), F.lit(None).cast("string"), KEY)
    return fields.union(added)


def _newest_values(rows: DataFrame) -> DataFrame:
    """The stripped fields (name, value) of each carrier's newest form; of equally new ones each field's greatest value."""
    values = {c: F.coalesce(py_strip(c), F.lit("")).alias(c) for c in CENSUS_COLUMNS if c != KEY}
    rows = rows.select(KEY, *values.values())
    newest = rows.groupBy(KEY).agg(F.max("mcs150_date").alias("newest"))
    rows = rows.join(newest, KEY).where("mcs150_date = newest").groupBy(KEY).agg(*[F.max(c).alias(c) for c in values])
    return rows.select(KEY, F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in values]).alias("fields"))


# ---------------------------------------------------------------- DuckDB statements

FILING_HISTORY_ROWS_SQL = """
WITH n AS (SELECT dot_number, arg_min_null(legal_name_searched, id) AS search_name FROM ucc_filings GROUP BY dot_number)
SELECT id, dot_number, row_number() OVER (PARTITION BY dot_number ORDER BY id) AS seq, search_name, ucc_number,
       filing_status AS status, expires_date, days_to_expiry AS days, secured_party AS party
FROM ucc_filings JOIN n USING (dot_number) WHERE match_found = 1
"""

_PARTY = f"upper({sql_strip('secured_party')})"
LENDER_MOVES_SQL = f"""
WITH l AS (SELECT dot_number, id, {sql_mdy('date_filed')} AS filed, {_PARTY} AS party FROM ucc_filings WHERE match_found = 1),
m AS (SELECT *, lag(party) OVER (PARTITION BY dot_number ORDER BY filed, id) AS from_party FROM l
      WHERE party <> '' AND NOT contains(party, '{FILING_AGENT_MARK}') AND filed IS NOT NULL)
SELECT from_party, party AS to_party, count(*) AS moves, count(DISTINCT dot_number) AS carriers
FROM m WHERE from_party <> party GROUP BY from_party, party
"""


def _newest_sql(table: str) -> str:
    fields = ", ".join(f"max(coalesce({sql_strip(c)}, '')) AS {c}" for c in CENSUS_COLUMNS if c != KEY)
    form = f"coalesce({sql_strip('mcs150_date')}, '')"
    newest = f"SELECT * FROM {table} QUALIFY {form} = max({form}) OVER (PARTITION BY dot_number)"
    rows = f"SELECT dot_number, {fields} FROM ({newest}) GROUP BY dot_number"
    return f"UNPIVOT ({rows}) ON * EXCLUDE (dot_number) INTO NAME \"column\" VALUE v"


CENSUS_CHANGES_SQL = f"""
WITH o AS ({_newest_sql('census_raw')}), n AS ({_newest_sql('census_delta')})
SELECT dot_number, n.column, nullif(o.v, '') AS old_value, nullif(n.v, '') AS new_value
FROM n JOIN o USING (dot_number, "column") WHERE n.v <> o.v
UNION ALL SELECT DISTINCT dot_number, 'dot_number', NULL, dot_number FROM census_delta
WHERE dot_number NOT IN (SELECT dot_number FROM census_raw)
"""
