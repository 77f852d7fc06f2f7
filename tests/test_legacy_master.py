"""Lien columns of the legacy master, worked out by hand. Carriers, lookups and liens are made up for the test."""

import pytest

from lienlens.operators.master import LEGACY_COLUMNS, build_master_legacy

# Log status and message, and liens by id: status, priority, number, filed, expires, secured party, days.
CARRIERS = {
    "first filed": ("FL", "found", None, [(1, "Lapsed", "P2a", "A1", "01/01/2015", "01/01/2020", "OLD BANK", -900),
                                          (2, " FILED ", "P3", "A2", "02/02/2022", "02/02/2027", "BANK", 32),
                                          (3, "Filed", "P2b", "A3", "03/03/2022", "01/09/2027", "TRUST", 8)]),
    "none filed": ("FL", "found", None, [(5, "Active", "", "B2", None, None, None, None), (4, "Lapsed", None, "B1", "", "", "X", None)]),
    "one lien": ("CA", "found", None, [(6, "Filed", "P2c", "C1", "04/04/2022", "02/20/2027", "FACTOR", 50)]),
    "no liens stored": ("CA", "found", None, []),
    "clear": ("FL", "not_found", None, []),
    "failed": ("FL", "error", "timeout", [(7, "Filed", "P3", "D1", "", "", "BANK", 1)]),
    "unseen": ("FL", None, None, []),
    "no registry": ("NC", None, None, []),
}
# alert_priority, ucc_found, ucc_number, date_filed, expires_date, secured_party, days_to_expiry, notes
EXPECTED = {
    "first filed": ("P3", "Sí", "A2", "02/02/2022", "02/02/2027", "BANK", 32, "3 filings (2 filed, 1 lapsed)"),
    "none filed": ("P4", "Sí", "B1", "", "", "X", None, "2 filings (0 filed, 1 lapsed)"),
    "one lien": ("P2c", "Sí", "C1", "04/04/2022", "02/20/2027", "FACTOR", 50, ""),
    "no liens stored": ("Error", "Error", "", "", "", "", None, "found sin filings en ucc_filings"),
    "clear": ("P1", "No", "", "", "", "", None, ""),
    "failed": ("Error", "Error", "", "", "", "", None, "timeout"),
    "unseen": ("Sin datos", "Sin datos (FL)", "", "", "", "", None, ""),
    "no registry": ("Sin datos", "Sin datos (NC)", "", "", "", "", None, "NC sin scraper UCC"),
}
LIEN = ("id long, filing_status string, alert_priority string, ucc_number string, date_filed string, expires_date string, "
        "secured_party string, days_to_expiry int")


@pytest.fixture(scope="module")
def rows(spark):
    from_display = [c for c in LEGACY_COLUMNS if c not in LIEN and c not in ("dot_number", "phy_state", "ucc_found", "notes")]
    display = spark.createDataFrame([(key, x[0]) for key, x in CARRIERS.items()], "dot_number string, phy_state string")
    display = display.selectExpr("*", *[f"'{c}' AS {c}" for c in from_display])
    log = spark.createDataFrame([(key, x[1], x[2]) for key, x in CARRIERS.items() if x[1]], "dot_number string, status string, error_msg string")
    liens = [(key, 1, *lien) for key, x in CARRIERS.items() for lien in x[3]] + [("clear", 0, 8, *[None] * 7)]
    filings = spark.createDataFrame(liens, f"dot_number string, match_found int, {LIEN}")
    return {r["dot_number"]: r for r in build_master_legacy(display, log, filings).collect()}


def test_lien_columns(rows):
    columns = ["alert_priority", "ucc_found", "ucc_number", "date_filed", "expires_date", "secured_party", "days_to_expiry", "notes"]
    assert {key: tuple(row[c] for c in columns) for key, row in rows.items()} == EXPECTED


def test_ranks_put_free_carriers_first_and_unknown_last(rows):
    ranks = {key: row["prio_rank"] for key, row in rows.items()}
    order = ["clear", "one lien", "first filed", "none filed", "unseen"]
    assert sorted(order, key=ranks.get) == order and len({ranks[key] for key in order}) == 5
