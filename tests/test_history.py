"""Dimension histories: the incremental merge against the set-based build."""

from __future__ import annotations

from pitwall.plans.history import history_from_snapshots, merge_snapshot

ROWS = "id BIGINT, v STRING, w INT, file_date STRING"
# Invented snapshots: a change, a disappearance, a return of old values, a NULL value.
SNAPS = [
    (1, "a", 1, "d1"), (2, "x", None, "d1"),
    (1, "a", 1, "d2"), (2, "y", None, "d2"), (3, "n", 0, "d2"),
    (1, "a", 1, "d3"), (3, "n", 0, "d3"),
    (1, "b", 1, "d4"), (2, "y", None, "d4"), (3, "n", 0, "d4"),
    (1, "a", 1, "d5"), (2, "y", None, "d5"),
]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_merge_equals_set_based_history(spark):
    rows = spark.createDataFrame(SNAPS, ROWS)
    full = history_from_snapshots(rows, "id", ["v", "w"])
    hist = history_from_snapshots(rows.where("file_date = 'd1'"), "id", ["v", "w"])
    for d in ("d2", "d3", "d4", "d5"):
        hist = merge_snapshot(hist, rows.where(f"file_date = '{d}'"), d, "id", ["v", "w"])
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert _sorted(hist.select(*full.columns)) == _sorted(full)


def test_versions_close_on_change_gap_and_reopen(spark):
    full = history_from_snapshots(spark.createDataFrame(SNAPS, ROWS), "id", ["v", "w"])
    one = sorted((r.v, r.valid_from, r.valid_to) for r in full.where("id = 1").collect())
    assert one == [("a", "d1", "d4"), ("a", "d5", None), ("b", "d4", "d5")]
    two = sorted((r.v, r.valid_from, r.valid_to) for r in full.where("id = 2").collect())
    assert two == [("x", "d1", "d2"), ("y", "d2", "d3"), ("y", "d4", None)]
