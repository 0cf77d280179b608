"""Lineage audits on a hand-built state with an orphan, a misfiled load and an empty correction."""

from __future__ import annotations

from helpers import make_tables, ts
from ledgerline.plans import audits

LOG = [
    (1, "manual", "2024-03-26_a.csv", ts("2024-03-27")),
    (2, "manual", "2024-03-26_a.csv", ts("2024-03-28")),      # correction without rows
    (3, "clicks", "2024-03-26_a.csv", ts("2024-03-27")),
    (4, "brand_map", "brand_map.csv", ts("2024-03-01")),
    (5, "brand_map", "brand_map.csv", ts("2024-03-15")),
]
MANUAL = [("2024-03-26", "S", "Op", "1", "1", "0", 1), ("2024-03-26", "S", "Op", "2", "1", "0", 1),
          ("2024-03-26", "S", "Op", "9", "1", "0", 3),          # logged as clicks
          ("2024-03-26", "S", "Op", "9", "1", "0", 99)]         # left by a stopped load
BRANDS = [("b1", "S1", 4), ("b2", "S2", 4), ("b1", "S1", 5), ("b2", "S3", 5), ("b3", None, 5)]


def _state(spark):
    return make_tables(spark, LOG, manual=MANUAL, brand_map=BRANDS)


def test_lineage_integrity(spark):
    got = {tuple(r) for r in audits.lineage_integrity(_state(spark)).collect()}
    assert got == {("manual_raw", 3, "wrong_dataset", 1), ("manual_raw", 99, "unlogged", 1)}


def test_empty_current_files(spark):
    got = [tuple(r) for r in audits.empty_current_files(_state(spark)).collect()]
    assert ("manual", "2024-03-26_a.csv", 2, 2, 2) in got


def test_snapshot_changes(spark):
    got = {tuple(r) for r in audits.snapshot_changes(_state(spark)).collect()}
    assert got == {("brand_map", "b2", "S2", None, 1, 0), ("brand_map", "b2", "S3", None, 0, 1),
                   ("brand_map", "b3", None, None, 0, 1)}


def test_repeated_and_corrected_loads(spark):
    log = [
        (1, "manual", "2024-03-26_a.csv", ts("2024-03-27", 3)),
        (2, "manual", "2024-03-26_a.csv", ts("2024-03-27", 4)),   # the same rows again, other order
        (3, "manual", "2024-03-26_a.csv", ts("2024-03-28", 4)),   # same count, one value changed
        (4, "manual", "2024-03-27_a.csv", ts("2024-03-28")),
        (5, "manual", "2024-03-27_a.csv", ts("2024-03-29")),      # both loads empty: equal
    ]
    a = ("2024-03-26", "S", "Op", "1", "1", "0")
    b = ("2024-03-26", "S", "Op", None, "1", "0")
    c = ("2024-03-26", "S", "Op", "", "1", "0")                  # '' differs from NULL
    manual = [a + (1,), b + (1,), a + (1,), b + (2,), a + (2,), a + (2,), a + (3,), c + (3,), a + (3,)]
    state = make_tables(spark, log, manual=manual)
    repeats = {(r["id"], r["previous_id"], r["rows"], r["minutes_apart"])
               for r in audits.duplicate_loads(state).collect()}
    assert repeats == {(2, 1, 3, 60), (5, 4, 0, 1440)}
    impact = {r["file_name"]: (r["previous_id"], r["current_id"], r["previous_rows"], r["current_rows"],
                               r["previous_amount"], r["current_amount"], r["changed"])
              for r in audits.correction_impact(state).collect()}
    assert impact == {"2024-03-26_a.csv": (2, 3, 3, 3, 2, 2, True),
                      "2024-03-27_a.csv": (4, 5, 0, 0, None, None, False)}
