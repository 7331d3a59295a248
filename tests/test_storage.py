"""Stored-table writes: upserts against a dictionary model, and their edge cases."""

from __future__ import annotations

import os
import shutil

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.storage import (
    Layer,
    MergeKeyError,
    keep_latest,
    Partitioning,
    TableSpec,
    drop_partitions_append,
    overwrite_partitions,
    replace_keys,
    rewrite_table,
    swap_in,
    upsert_columns,
    upsert_rows,
)
from pitwall.storage.compaction import compact_table, data_files

SPEC = TableSpec(
    "facts", "race_id BIGINT, driver_id BIGINT, value STRING", keys=("race_id", "driver_id"),
    partitioning=Partitioning("race_bucket", "race_id", 10),
)
ROWS = "race_id BIGINT, driver_id BIGINT, value STRING"


def _state(layer, spec=SPEC):
    return {(r.race_id, r.driver_id): r.value for r in layer.read(spec).collect()}


batches = st.lists(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 3), st.one_of(st.none(), st.text("abc", max_size=3))),
        max_size=12, unique_by=lambda t: (t[0], t[1]),
    ),
    min_size=1, max_size=3,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches)
def test_upsert_equals_dictionary_model(spark, scratch, seq):
    layer = Layer(spark, os.path.join(scratch, f"run{abs(hash(str(seq)))}"), "t")
    model: dict = {}
    for batch in seq:
        upsert_rows(spark.createDataFrame(batch, ROWS), layer, SPEC)
        model.update({(r, d): v for r, d, v in batch})
    assert _state(layer) == model


def test_update_to_null_sticks_and_untouched_partitions_keep_their_files(spark, scratch):
    layer = Layer(spark, scratch, "t")
    upsert_rows(spark.createDataFrame([(1, 1, "a"), (25, 1, "b")], ROWS), layer, SPEC)
    untouched = os.path.join(scratch, "facts", "race_bucket=2")
    before = sorted(os.listdir(untouched))
    upsert_rows(spark.createDataFrame([(1, 1, None), (3, 2, "c")], ROWS), layer, SPEC)
    assert _state(layer) == {(1, 1): None, (3, 2): "c", (25, 1): "b"}
    assert sorted(os.listdir(untouched)) == before


@pytest.mark.parametrize("rows", [[(1, None, "a")], [(1, 1, "a"), (1, 1, "b")]])
def test_null_or_repeated_keys_stop_the_load(spark, scratch, rows):
    layer = Layer(spark, scratch, "t")
    with pytest.raises(MergeKeyError):
        upsert_rows(spark.createDataFrame(rows, ROWS), layer, SPEC)
    assert not layer.exists(SPEC)


def test_partition_must_follow_from_the_keys(spark, scratch):
    spec = TableSpec("x", ROWS, keys=("driver_id",), partitioning=Partitioning("b", "race_id", 10))
    with pytest.raises(ValueError):
        upsert_rows(spark.createDataFrame([(1, 1, "a")], ROWS), Layer(spark, scratch, "t"), spec)


COLS = TableSpec(
    "scored", "race_id BIGINT, driver_id BIGINT, name STRING, score INT, created_date TIMESTAMP, "
    "updated_date TIMESTAMP", keys=("race_id", "driver_id"),
    partitioning=Partitioning("race_bucket", "race_id", 10),
)
COL_ROWS = "race_id BIGINT, driver_id BIGINT, name STRING, score INT"


def test_column_upsert_updates_only_listed_columns(spark, scratch):
    layer = Layer(spark, scratch, "t")
    t1, t2 = F.lit("2024-01-01 00:00:00").cast("timestamp"), F.lit("2024-02-01 00:00:00").cast("timestamp")
    kw = dict(keys=["race_id", "driver_id"], update=["score"], insert=["race_id", "driver_id", "name", "score"])
    upsert_columns(spark.createDataFrame([(1, 1, "old", 5)], COL_ROWS), layer, COLS, as_of=t1, **kw)
    upsert_columns(spark.createDataFrame([(1, 1, "new", None), (2, 1, "x", 3)], COL_ROWS), layer, COLS,
                   as_of=t2, **kw)
    rows = {(r.race_id, r.driver_id): r for r in layer.read(COLS).collect()}
    assert rows[(1, 1)].name == "old" and rows[(1, 1)].score is None
    assert str(rows[(1, 1)].created_date).startswith("2024-01-01")
    assert str(rows[(1, 1)].updated_date).startswith("2024-02-01")
    assert rows[(2, 1)].name == "x" and rows[(2, 1)].updated_date is None


def test_column_upsert_leaves_unlisted_insert_columns_null(spark, scratch):
    layer = Layer(spark, scratch, "t")
    upsert_columns(spark.createDataFrame([(1, 1, "n", 5)], COL_ROWS), layer, COLS, ["race_id", "driver_id"],
                   update=["score"], insert=["race_id", "driver_id", "name"])
    (row,) = layer.read(COLS).collect()
    assert row.score is None and row.name == "n"


def test_drop_partitions_append_replaces_whole_races(spark, scratch):
    spec = TableSpec("by_race", ROWS, partitioning=Partitioning("race_bucket", "race_id", 10))
    layer = Layer(spark, scratch, "t")
    drop_partitions_append(spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], ROWS), layer,
                           spec, ["race_id"])
    drop_partitions_append(spark.createDataFrame([(1, 2, "z"), (1, 2, "z")], ROWS), layer, spec, ["race_id"])
    got = sorted((r.race_id, r.driver_id, r.value) for r in layer.read(spec).collect())
    assert got == [(1, 2, "z"), (1, 2, "z"), (2, 1, "c")]


def test_overwrite_partitions_keeps_other_partitions_and_rewrite_drops_them(spark, scratch):
    spec = TableSpec("seasons", "race_year INT, v STRING",
                     partitioning=Partitioning("race_year", "race_year", hidden=False))
    layer = Layer(spark, scratch, "t")
    overwrite_partitions(spark.createDataFrame([(2020, "a"), (2021, "b")], "race_year INT, v STRING"), layer, spec)
    overwrite_partitions(spark.createDataFrame([(2021, "c")], "race_year INT, v STRING"), layer, spec)
    assert sorted(tuple(r) for r in layer.read(spec).collect()) == [(2020, "a"), (2021, "c")]
    rewrite_table(layer.read(spec).where("race_year = 2021"), layer, spec)
    assert sorted(tuple(r) for r in layer.read(spec).collect()) == [(2021, "c")]


@pytest.mark.parametrize("write, kept", [(upsert_rows, {(1, 1): "new", (2, 1): "b", (30, 1): "c"}), (rewrite_table, {(1, 1): "new"})])
def test_readers_see_through_an_interrupted_swap_and_the_next_writer_finishes_it(spark, scratch, monkeypatch, write, kept):
    layer = Layer(spark, scratch, "processed")
    upsert_rows(spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (30, 1, "c")], ROWS), layer, SPEC)

    def stop(self, spec, stage, whole, arranged=False):
        """Stops the way a lost driver would: the first bucket is gone and its replacement is not there yet."""
        shutil.rmtree(f"{self.path(spec)}/race_bucket=0")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Layer, "put_in_place", stop)
        with pytest.raises(RuntimeError):
            write(spark.createDataFrame([(1, 1, "new")], ROWS), layer, SPEC)
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names)
    before = files()
    assert _state(Layer(spark, scratch, "processed")) == kept
    assert files() == before  # reading writes nothing
    upsert_rows(spark.createDataFrame([(2, 9, "next")], ROWS), layer, SPEC)
    assert _state(layer) == kept | {(2, 9): "next"} and not layer.open_swaps(SPEC)


def _rows_and_files(layer, spec):
    return sorted(map(tuple, layer.read(spec).collect())), sorted(r.file for r in data_files(layer, spec).collect())


@pytest.mark.parametrize("partitioning", [SPEC.partitioning, None])
def test_compaction_merges_small_files_once(spark, scratch, partitioning):
    spec = TableSpec("many", ROWS, keys=("race_id", "driver_id"), partitioning=partitioning)
    layer = Layer(spark, scratch, "t")
    rows = [(i % 25, i, "x") for i in range(60)] + [(3, 3, "twice"), (3, 3, "twice")]
    swap_in(spec.conform(spark.createDataFrame(rows, ROWS)).repartition(4), layer, spec, arranged=True)
    before, files = _rows_and_files(layer, spec)
    parts = 3 if partitioning else 1
    assert compact_table(layer, spec) == (62, len(files), parts) and len(files) > parts
    after, merged = _rows_and_files(layer, spec)
    assert after == before
    found = [f for d, _, names in os.walk(f"{scratch}/many") for f in names if f.endswith(".parquet")]
    assert len(found) == parts  # no other data files are left
    assert compact_table(layer, spec) == (62, parts, parts) and _rows_and_files(layer, spec)[1] == merged
    upsert_rows(spark.createDataFrame([(3, 99, "later")], ROWS), layer, spec)
    assert layer.read(spec).count() == 63


def test_compaction_stops_at_the_target_size(spark, scratch):
    spec = TableSpec("many", ROWS)
    layer = Layer(spark, scratch, "t")
    swap_in(spark.range(0, 40_000, 1, 8).selectExpr("id AS race_id", "id AS driver_id", "uuid() AS value"), layer, spec, arranged=True)
    size = sum(r.bytes for r in data_files(layer, spec).collect())
    rows, before, after = compact_table(layer, spec, size // 3)
    assert (rows, before) == (40_000, 8) and after <= 3
    assert compact_table(layer, spec, size // 3) == (rows, after, after)


def test_interrupted_compaction_is_finished_by_the_next(spark, scratch, monkeypatch):
    layer = Layer(spark, scratch, "t")
    swap_in(SPEC.conform(spark.createDataFrame([(i, i, "x") for i in range(20)], ROWS)).repartition(4), layer, SPEC, arranged=True)
    before, _ = _rows_and_files(layer, SPEC)

    def stop(self, *args, **more):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Layer, "put_in_place", stop)
        with pytest.raises(RuntimeError):
            compact_table(layer, SPEC)
    assert sorted(map(tuple, layer.read(SPEC).collect())) == before
    compact_table(layer, SPEC)
    after, files = _rows_and_files(layer, SPEC)
    assert after == before and len(files) == 2


def test_replaced_keys_leave_no_row_behind(spark, scratch):
    layer = Layer(spark, scratch, "t")
    upsert_rows(spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (30, 1, "c")], ROWS), layer, SPEC)
    replace_keys(spark.createDataFrame([(1, 1), (5, 5)], "race_id long, driver_id long"),
                 spark.createDataFrame([(1, 1, "new"), (41, 1, "d")], ROWS), layer, SPEC)
    assert _state(layer) == {(1, 1): "new", (2, 1): "b", (30, 1): "c", (41, 1): "d"}
    replace_keys(layer.read(SPEC).where("race_id = 30"), layer.read(SPEC).limit(0), layer, SPEC)  # the last row of its partition
    assert _state(layer) == {(1, 1): "new", (2, 1): "b", (41, 1): "d"}


def test_latest_rows_stay_whatever_order_they_come_in(spark, scratch):
    layer = Layer(spark, scratch, "latest")
    spec = TableSpec("laps", "race_id BIGINT, lap INT, ms INT, file_date STRING", ("race_id", "lap"), Partitioning("bucket", "race_id", 10))
    rows = lambda *r: spark.createDataFrame(r, "race_id long, lap int, ms int, file_date string")
    keep_latest(rows((1, 1, 90, "b"), (1, 2, 91, "b"), (11, 1, 80, "b")), layer, spec, "file_date")
    for _ in range(2):
        around = keep_latest(rows((1, 1, 99, "a"), (1, 2, 92, "c")), layer, spec, "file_date")
    assert sorted(r.ms for r in around.collect()) == [90, 92]
    assert sorted(r.ms for r in layer.read(spec).collect()) == [80, 90, 92]
