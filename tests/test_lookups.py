"""Outcome and priority of registry lookups, for made-up replies with expected rows worked out by hand."""

import json
import os

import pytest

from lienlens.plans import registry
from lienlens.schema import RESPONSES_SCHEMA

RUN, TIME = "r20270101", "2027-01-01T10:00:00+00:00"


def fl_search(*hits, **fields):
    debtors = [{"rowNumber": 1, "name": "A CO", "uccNumber": number, "status": status, "address": "1 ROAD", "state": "FL"}
               for number, status in hits]
    return json.dumps({"notOk": False, "payload": {"debtors": debtors}} | fields)


def fl_detail(expires, status=""):
    return json.dumps({"notOk": False, "payload": {
        "status": status, "fileDate": "2022-01-05T00:00:00-05:00", "expirationDate": f"{expires}T00:00:00-05:00",
        "documentType": "", "secureds": [{"name": "BANK", "address": "2 STREET", "city": "TOWN", "state": "GA"}]}})


def ca_page(*titles, lapse="", status="Active"):
    return json.dumps({"rows": {str(k): {"TITLE": title, "LAPSE_DATE": lapse, "STATUS": status, "RECORD_NUM": f"U{k}"}
                                for k, title in enumerate(titles)}})


# Carrier: (registry, [(kind, page, lien, body)], status, liens, priority, active liens, least days)
LOOKUPS = {
    "none": ("FL", [("search", 0, None, fl_search())], "not_found", 0, "P1", 0, None),
    "blank number": ("FL", [("search", 0, None, fl_search((" ", "Filed")))], "not_found", 0, "P1", 0, None),
    "soon": ("FL", [("search", 0, None, fl_search(("N1", "Filed"), ("N1", "Lapsed"), ("N2", " filed "))),
                    ("detail", None, "N1", fl_detail("2027-01-31")), ("detail", None, "N2", fl_detail("2027-03-02"))],
             "found", 2, "P2b", 2, 30),
    "later": ("FL", [("search", 0, None, fl_search(("N1", "Filed"))), ("detail", None, "N1", fl_detail("2027-03-02"))],
              "found", 1, "P2c", 1, 60),
    "past": ("FL", [("search", 0, None, fl_search(("N1", "Filed"))), ("detail", None, "N1", fl_detail("2026-12-22"))],
             "found", 1, "P2b", 1, -10),
    "detail status": ("FL", [("search", 0, None, fl_search(("N1", "Filed"))),
                             ("detail", None, "N1", fl_detail("2027-01-31", "Lapsed"))], "found", 1, "P2a", 0, None),
    "broken detail": ("FL", [("search", 0, None, fl_search(("N1", "Filed"))), ("detail", None, "N1", '{"notOk": fal')],
                      "found", 1, "P4", 1, None),
    "refused": ("FL", [("search", 0, None, fl_search(notOk=True))], "error", 0, "ERROR", 0, None),
    "cut off": ("FL", [("search", 0, None, fl_search(("N1", "Filed"))[:40])], "error", 0, "ERROR", 0, None),
    "no reply": ("FL", [("search", 0, None, None)], "error", 0, "ERROR", 0, None),
    "Tro-Max Co.": ("CA", [("search", 0, None, ca_page("TRO MAX CO - TOWN, CA", "TRO MAX COMPANY - TOWN, CA", lapse="1/1/2028"))],
                    "found", 1, "P3", 1, 365),
    "other names": ("CA", [("search", 0, None, ca_page("SOMEONE - TOWN, CA"))], "not_found", 0, "P1", 0, None),
    "page failed": ("CA", [("search", 0, None, ca_page("SOMEONE - TOWN, CA")), ("search", 100, None, None)],
                    "error", 0, "ERROR", 0, None),
    "many names": ("CA", [("search", 0, None, ca_page(*["SOMEONE - TOWN, CA"] * 1000))], "error", 0, "ERROR", 0, None),
    "AB": ("CA", [("search", 0, None, ca_page("SOMEONE - TOWN, CA"))], "error", 0, "ERROR", 0, None),
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("replies"))
    rows = [(RUN, name, name, state, kind, page, lien, body, TIME)
            for name, (state, replies, *_) in LOOKUPS.items() for kind, page, lien, body in replies]
    spark.createDataFrame(rows + rows[:5], RESPONSES_SCHEMA).write.parquet(os.path.join(folder, "registry_responses.parquet"))
    log = [("none", "2026-06-01T00:00:00+00:00", "error"), ("refused", "2026-06-01T00:00:00+00:00", "found"),
           ("soon", "2027-06-01T00:00:00+00:00", "not_found"), ("later", TIME, "error"), ("unseen", TIME, "found")]
    old = spark.createDataFrame(log, "dot_number string, scraped_at string, status string")
    old.selectExpr("dot_number", "scraped_at", "status", "0 filings_n", "'P1' priority", "'' error_msg").write.parquet(os.path.join(folder, "scrape_log.parquet"))
    return folder


def test_details_win_unless_empty(spark, base):
    rows = {(r["dot_number"], r["ucc_number"]): r for r in registry.filing_detail_enrich(spark, base).collect()}
    soon, broken = rows["soon", "N1"], rows["broken detail", "N1"]
    assert (soon["status"], soon["date_filed"], soon["expires_date"], soon["filing_type"], soon["secured_party"],
            soon["has_detail"]) == ("Filed", "01/05/2022", "01/31/2027", "UCC1", "BANK", True)
    assert (broken["status"], broken["date_filed"], broken["expires_date"], broken["filing_type"], broken["secured_party"],
            broken["has_detail"]) == ("Filed", "", "", "UCC1", None, False)
    assert rows["detail status", "N1"]["status"] == "Lapsed" and "2 STREET" in soon["party_addr"] and "1 ROAD" in broken["party_addr"]
