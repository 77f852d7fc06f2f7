"""Column sets shared by every job.

The census is delivered as 147 text columns; the typed carriers table keeps
145 of them (the two always-empty ``*_barrio`` columns are dropped) and turns
57 quantity columns into 64-bit integers. One list drives every table so that
the census, carriers, master and exports cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw census columns in delivery order (147 text columns).
CENSUS_COLUMNS: list[str] = [
    "dot_number", "legal_name", "dba_name", "phy_state", "phy_city", "phy_street",
    "phy_zip", "phone", "cell_phone", "email_address", "company_officer_1",
    "power_units", "truck_units", "fleetsize", "total_drivers", "classdef",
    "carrier_operation", "safety_rating", "mcs150_date", "status_code", "add_date",
    "dun_bradstreet_no", "phy_omc_region", "safety_inv_terr", "business_org_id",
    "mcs150_mileage", "mcs150_mileage_year", "mcs151_mileage", "total_cars",
    "mcs150_update_code_id", "prior_revoke_flag", "prior_revoke_dot_number", "fax",
    "company_officer_2", "business_org_desc", "bus_units", "review_id",
    "recordable_crash_rate", "mail_nationality_indicator",
    "phy_nationality_indicator", "carship", "docket1prefix", "docket1",
    "docket2prefix", "docket2", "docket3prefix", "docket3", "pointnum",
    "total_intrastate_drivers", "mcsipstep", "mcsipdate", "hm_ind",
    "interstate_beyond_100_miles", "interstate_within_100_miles",
    "intrastate_beyond_100_miles", "intrastate_within_100_miles", "total_cdl",
    "avg_drivers_leased_per_month", "phy_country", "phy_cnty", "phy_barrio",
    "carrier_mailing_street", "carrier_mailing_state", "carrier_mailing_city",
    "carrier_mailing_country", "carrier_mailing_zip", "carrier_mailing_cnty",
    "mail_barrio", "carrier_mailing_und_date", "driver_inter_total", "review_type",
    "review_date", "safety_rating_date", "undeliv_phy", "crgo_genfreight",
    "crgo_household", "crgo_metalsheet", "crgo_motoveh", "crgo_drivetow",
    "crgo_logpole", "crgo_bldgmat", "crgo_mobilehome", "crgo_machlrg",
    "crgo_produce", "crgo_liqgas", "crgo_intermodal", "crgo_passengers",
    "crgo_oilfield", "crgo_livestock", "crgo_grainfeed", "crgo_coalcoke",
    "crgo_meat", "crgo_garbage", "crgo_usmail", "crgo_chem", "crgo_drybulk",
    "crgo_coldfood", "crgo_beverages", "crgo_paperprod", "crgo_utility",
    "crgo_farmsupp", "crgo_construct", "crgo_waterwell", "crgo_cargoothr",
    "crgo_cargoothr_desc", "owntruck", "owntract", "owntrail", "owncoach",
    "ownschool_1_8", "ownschool_9_15", "ownschool_16", "ownbus_16", "ownvan_1_8",
    "ownvan_9_15", "ownlimo_1_8", "ownlimo_9_15", "ownlimo_16", "trmtruck",
    "trmtract", "trmtrail", "trmcoach", "trmschool_1_8", "trmschool_9_15",
    "trmschool_16", "trmbus_16", "trmvan_1_8", "trmvan_9_15", "trmlimo_1_8",
    "trmlimo_9_15", "trmlimo_16", "trptruck", "trptract", "trptrail", "trpcoach",
    "trpschool_1_8", "trpschool_9_15", "trpschool_16", "trpbus_16", "trpvan_1_8",
    "trpvan_9_15", "trplimo_1_8", "trplimo_9_15", "trplimo_16",
    "docket1_status_code", "docket2_status_code", "docket3_status_code",
]

# Census columns that are always empty and are not kept in the carriers table.
DROPPED_COLUMNS: frozenset[str] = frozenset({"phy_barrio", "mail_barrio"})

# The 57 census quantities stored as 64-bit integers.
QUANTITY_COLUMNS: list[str] = [
    "power_units", "truck_units", "fleetsize", "total_drivers", "mcs150_mileage",
    "mcs150_mileage_year", "mcs151_mileage", "total_cars", "bus_units",
    "recordable_crash_rate", "total_intrastate_drivers",
    "interstate_beyond_100_miles", "interstate_within_100_miles",
    "intrastate_beyond_100_miles", "intrastate_within_100_miles", "total_cdl",
    "avg_drivers_leased_per_month", "driver_inter_total", "owntruck", "owntract",
    "owntrail", "owncoach", "ownschool_1_8", "ownschool_9_15", "ownschool_16",
    "ownbus_16", "ownvan_1_8", "ownvan_9_15", "ownlimo_1_8", "ownlimo_9_15",
    "ownlimo_16", "trmtruck", "trmtract", "trmtrail", "trmcoach", "trmschool_1_8",
    "trmschool_9_15", "trmschool_16", "trmbus_16", "trmvan_1_8", "trmvan_9_15",
    "trmlimo_1_8", "trmlimo_9_15", "trmlimo_16", "trptruck", "trptract",
    "trptrail", "trpcoach", "trpschool_1_8", "trpschool_9_15", "trpschool_16",
    "trpbus_16", "trpvan_1_8", "trpvan_9_15", "trplimo_1_8", "trplimo_9_15",
    "trplimo_16",
]

# Typed carriers table: census order without the dropped columns (145).
CARRIER_COLUMNS: list[str] = [c for c in CENSUS_COLUMNS if c not in DROPPED_COLUMNS]

# The 30 cargo flags ('X' or NULL).
CARGO_FLAGS: list[str] = [
    c for c in CENSUS_COLUMNS if c.startswith("crgo_") and c != "crgo_cargoothr_desc"
]

# Columns the master adds to the 145 carrier columns (17, in published order).
MASTER_EXTRA_COLUMNS: list[str] = [
    "units", "priority", "prio_rank", "ucc_found", "ucc_number", "date_filed",
    "expires_date", "expires_date_iso", "days_to_expiry", "secured_party",
    "secured_party_type", "filing_status", "state_registry", "n_filings",
    "scraped_at", "notes", "search_name",
]

# Columns of the stored filings table, in order.
FILING_COLUMNS: list[str] = [
    "id", "dot_number", "legal_name_searched", "match_found", "alert_priority",
    "ucc_number", "date_filed", "expires_date", "days_to_expiry", "secured_party",
    "secured_party_addr", "secured_party_type", "filing_type", "filing_status",
    "state_registry", "scraped_at",
]

FILINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("dot_number", T.StringType(), False),
    T.StructField("legal_name_searched", T.StringType()),
    T.StructField("match_found", T.ShortType(), False),
    T.StructField("alert_priority", T.StringType()),
    T.StructField("ucc_number", T.StringType()),
    T.StructField("date_filed", T.StringType()),
    T.StructField("expires_date", T.StringType()),
    T.StructField("days_to_expiry", T.IntegerType()),
    T.StructField("secured_party", T.StringType()),
    T.StructField("secured_party_addr", T.StringType()),
    T.StructField("secured_party_type", T.StringType()),
    T.StructField("filing_type", T.StringType()),
    T.StructField("filing_status", T.StringType()),
    T.StructField("state_registry", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
])

LOG_COLUMNS: list[str] = ["dot_number", "scraped_at", "status", "filings_n", "priority", "error_msg"]

LOG_SCHEMA = T.StructType([
    T.StructField("dot_number", T.StringType(), False),
    T.StructField("scraped_at", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("filings_n", T.IntegerType()),
    T.StructField("priority", T.StringType()),
    T.StructField("error_msg", T.StringType()),
])

RESPONSE_COLUMNS: list[str] = [
    "run_id", "dot_number", "legal_name_searched", "state_registry", "kind",
    "page_offset", "ucc_number", "body", "scraped_at",
]

RESPONSES_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("dot_number", T.StringType()),
    T.StructField("legal_name_searched", T.StringType()),
    T.StructField("state_registry", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("ucc_number", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
])

CENSUS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CENSUS_COLUMNS])

WATERMARK_SCHEMA = T.StructType([
    T.StructField("last_max_date", T.StringType()),
    T.StructField("last_pull_at", T.StringType()),
    T.StructField("total_rows", T.LongType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("dot_number", T.StringType(), False),
    T.StructField("snapshot_date", T.DateType(), False),
    T.StructField("priority", T.StringType(), False),
])

# The ten raw census columns most jobs show when they return raw rows.
RAW_PREVIEW_COLUMNS: list[str] = [
    "dot_number", "legal_name", "dba_name", "phy_state", "power_units",
    "mcs150_date", "status_code", "add_date", "crgo_genfreight", "docket3_status_code",
]

# The ten typed carrier columns most jobs show.
CARRIER_PREVIEW_COLUMNS: list[str] = [
    "dot_number", "legal_name", "dba_name", "phy_state", "status_code",
    "mcs150_date", "power_units", "truck_units", "total_drivers", "mcs150_mileage",
]

assert len(CENSUS_COLUMNS) == 147
assert len(CARRIER_COLUMNS) == 145
assert len(QUANTITY_COLUMNS) == 57
assert set(QUANTITY_COLUMNS) <= set(CARRIER_COLUMNS)
assert len(CARGO_FLAGS) == 30
