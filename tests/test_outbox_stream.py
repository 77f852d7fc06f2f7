"""The outbox stream resumes after a stop and takes late weeks in date order."""

import datetime as dt
import os

from lienlens.operators.changes import outbox_events, outbox_from_events
from lienlens.streaming.outbox import SNAPSHOT_SCHEMA, run_lead_outbox

WEEKS = [dt.date(2027, 1, day) for day in (1, 8, 15, 22)]
# Made-up priorities by carrier and week; None is a week without a row.
CARRIERS = {
    "late-start": ["P1", "P1", "P1", "P1"],
    "late-gap": ["P3", "P1", "P1", "P1"],
    "late-return": ["P1", "P4", "P1", "P1"],
    "never": ["P4", "Error", "P3", "P4"],
    "joins": [None, None, "P2b", "P2c"],
    "lost": ["P2a", "P4", None, "P3"],
}


def test_restart_and_late_week_give_the_batch_outbox(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "outbox")
    seen = []
    for step, weeks in enumerate([[2], [0, 3], [1], [1]]):  # the second week comes last, and twice
        rows = [(key, WEEKS[w], by_week[w]) for key, by_week in CARRIERS.items() for w in weeks if by_week[w]]
        spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part-{step}"))
        seen += rows
        got = run_lead_outbox(spark, os.path.join(landing, "*"), out)  # each run resumes from the checkpoint
        want = outbox_from_events(outbox_events(spark.createDataFrame(seen, SNAPSHOT_SCHEMA)))
        assert sorted(got.collect()) == sorted(want.collect())
    assert {r["dot_number"]: r["since"] for r in got.collect()} == {
        "late-start": WEEKS[0], "late-gap": WEEKS[1], "late-return": WEEKS[2], "joins": WEEKS[3], "lost": WEEKS[0]}
