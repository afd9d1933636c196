"""Tests for upserts, delivery merges and scratch directories, including recovery from partial writes."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest

from tests.made_up_tables import make_trip, write_table
from tests.support import to_sorted_tuples
from zonecast.jobs import deliveries
from zonecast.plans.features import trip_training_table
from zonecast.profiles import WINDOW
from zonecast.schemas import DELIVERED_TRIP, to_ddl
from zonecast.session import session_settings
from zonecast.sources import storage, workspace
from zonecast.sources.keyed_table import KeyedTable

FIELDS = {"key": "string", "value": "bigint"}
START = datetime(2024, 1, 2)
FIRST = date(2024, 1, 4)
SECOND = date(2024, 1, 11)
THIRD = date(2024, 1, 18)


def open_table(spark, path, **options):
    return KeyedTable(spark, str(path), FIELDS, ["key"], **options)


def create_df(spark, values):
    return spark.createDataFrame(list(values.items()), to_ddl(FIELDS))


def test_upserts_keep_latest_value_per_key_across_compactions(spark, tmp_path):
    table = open_table(spark, tmp_path, fold=2)
    expected = {}
    assert table.read().collect() == []
    changes = [{"a": 1, None: 1}, {"b": 2}, {"a": None}, {}, {None: 5, "b": 0}]
    for i, change in enumerate(changes):
        assert table.upsert(create_df(spark, change), f"change-{i}")
        expected |= change
        assert dict(to_sorted_tuples(open_table(spark, tmp_path).read())) == expected
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2


def test_upsert_is_idempotent_per_label_and_does_not_restore_replaced_rows(
    spark, tmp_path
):
    table = open_table(spark, tmp_path, fold=3)
    table.upsert(create_df(spark, {"a": 1}), "first")
    table.replace(create_df(spark, {"b": 2}), "second")
    assert not open_table(spark, tmp_path).upsert(create_df(spark, {"a": 1}), "first")
    assert to_sorted_tuples(table.read()) == [("b", 2)]
    open_table(spark, tmp_path, fold=3).upsert(create_df(spark, {"c": 3}), "third")
    assert to_sorted_tuples(table.read()) == [("b", 2), ("c", 3)]


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path):
    open_table(spark, tmp_path).upsert(create_df(spark, {"a": 1}), "first")
    write_table(tmp_path / "commit=2-2-second", FIELDS, [{"key": "z", "value": 9}])
    table = open_table(spark, tmp_path)
    assert (table.labels(), to_sorted_tuples(table.read())) == (["first"], [("a", 1)])
    assert table.upsert(create_df(spark, {"b": 2}), "second")
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("change", [KeyedTable.upsert, KeyedTable.replace])
def test_expiration_bounds_commit_count_and_keeps_commits_from_other_runs(
    spark, tmp_path, change
):
    open_table(spark, tmp_path).upsert(create_df(spark, {"a": -1}), "earlier-run")
    reader = open_table(spark, tmp_path)
    assert reader.labels() == ["earlier-run"]
    for batch_id in range(9):
        table = open_table(spark, tmp_path, fold=2, levels=1, expire=True)
        snapshot_df = table.read()
        change(table, create_df(spark, {"a": batch_id}), f"batch-{batch_id}")
        assert to_sorted_tuples(snapshot_df) == [("a", batch_id - 1)]
        assert len(list(tmp_path.glob("commit=*-batch-*"))) <= 4
    assert to_sorted_tuples(reader.read()) == [("a", 8)]
    assert reader.superseded_folders()[0].endswith("earlier-run")


def test_delivery_reads_only_affected_day_partitions(spark, tmp_path):
    trips_dir = tmp_path / "trips"
    output = tmp_path / "output"
    trips = [make_trip(START + step * WINDOW, 1, FIRST) for step in range(0, 5 * 96, 3)]
    source = write_table(trips_dir, DELIVERED_TRIP, trips)
    deliveries.merge_deliveries(spark, source, str(output))
    deliveries.refresh_training_table(spark, source, str(output))
    unaffected_files = [
        path
        for path in output.rglob("day=*/part-*")
        if path.parent.name != "day=2024-01-04"
    ]
    assert len(unaffected_files) >= 3 * 4
    for path in unaffected_files:
        path.write_text("Corrupted on purpose, so that reading this day fails.")
    noon = datetime(2024, 1, 4, 12)
    write_table(trips_dir, DELIVERED_TRIP, [make_trip(noon, 1, SECOND)])
    deliveries.merge_deliveries(spark, source, str(output))
    merged_df = deliveries.open_demand_table(spark, str(output)).read([noon.date()])
    assert to_sorted_tuples(merged_df.filter("trip_count > 1")) == [
        (noon, 1, 2, FIRST, SECOND)
    ]
    assert deliveries.refresh_training_table(spark, source, str(output)).count() == 6


def test_incremental_refresh_matches_rebuild_after_grid_growth_and_crash(
    spark, tmp_path, fail_once
):
    trips_dir = tmp_path / "trips.parquet"
    output = str(tmp_path / "output")
    cells_by_delivery = {
        FIRST: [(100, 1), (102, 2)],
        SECOND: [(95, 1), (98, 2), (191, 1), (193, 1)],
        THIRD: [(3, 2), (192, 1), (400, 3)],
    }
    fail_once(deliveries, "_write_outline", after_call=3)
    for day, cells in cells_by_delivery.items():
        trips = [make_trip(START + step * WINDOW, zone, day) for step, zone in cells]
        source = write_table(trips_dir, DELIVERED_TRIP, trips)
        if day == THIRD:
            with pytest.raises(RuntimeError, match="simulated"):
                deliveries.refresh_training_table(spark, source, output)
        deliveries.refresh_training_table(spark, source, output)
        stored_df = deliveries.open_training_table(spark, output).read()
        assert to_sorted_tuples(stored_df) == to_sorted_tuples(
            trip_training_table(spark, str(tmp_path))
        )


def test_warns_when_rows_are_added_to_applied_delivery(spark, tmp_path, caplog):
    for expect_warning in (False, True):
        source = write_table(
            tmp_path / "trips", DELIVERED_TRIP, [make_trip(START, 1, FIRST)] * 2
        )
        deliveries.merge_deliveries(spark, source, str(tmp_path))
        assert (
            f"2 rows joined the applied delivery of {FIRST}" in caplog.text
        ) == expect_warning


def test_merge_is_idempotent_and_does_not_need_earlier_source_files(spark, tmp_path):
    output = str(tmp_path / "output")
    for day in (THIRD, FIRST, FIRST):
        source = write_table(
            tmp_path / str(day), DELIVERED_TRIP, [make_trip(START, 1, day)] * 2
        )
        merged_df = deliveries.merge_deliveries(spark, source, output)
    assert to_sorted_tuples(merged_df) == [(START, 1, 4, FIRST, THIRD)]
    assert deliveries.open_demand_table(spark, output).labels() == [
        str(THIRD),
        str(FIRST),
    ]


def test_merge_resumes_after_crash(spark, tmp_path, fail_once):
    trips = [make_trip(START, 1, day) for day in (THIRD, SECOND, FIRST)]
    source = write_table(tmp_path / "trips", DELIVERED_TRIP, trips)
    fail_once(KeyedTable, "upsert", after_call=2)
    with pytest.raises(RuntimeError, match="simulated"):
        deliveries.merge_deliveries(spark, source, str(tmp_path))
    assert deliveries.open_demand_table(spark, str(tmp_path)).labels() == [
        str(FIRST),
        str(SECOND),
    ]
    merged_df = deliveries.merge_deliveries(spark, source, str(tmp_path))
    assert to_sorted_tuples(merged_df) == [(START, 1, 3, FIRST, THIRD)]


def test_late_trip_updates_six_training_rows_and_second_refresh_is_noop(
    spark, tmp_path
):
    trips_dir = tmp_path / "trips.parquet"
    output = str(tmp_path / "output")
    trips = [
        make_trip(START + step * WINDOW, zone, FIRST)
        for step in range(20)
        for zone in (1, 2)
    ]
    source = write_table(trips_dir, DELIVERED_TRIP, trips)
    assert deliveries.refresh_training_table(spark, source, output).count() == 2 * 15
    write_table(trips_dir, DELIVERED_TRIP, [make_trip(START + 10 * WINDOW, 1, SECOND)])
    changes_df = deliveries.refresh_training_table(spark, source, output)
    assert to_sorted_tuples(changes_df, "pickup_window", "zone_id", "change_kind") == [
        (START + step * WINDOW, 1, "update") for step in range(9, 15)
    ]
    table = deliveries.open_training_table(spark, output)
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        trip_training_table(spark, str(tmp_path))
    )
    fingerprint_before = storage.fingerprint(spark, table.path)
    assert deliveries.refresh_training_table(spark, source, output).isEmpty()
    assert storage.fingerprint(spark, table.path) == fingerprint_before
    with pytest.raises(ValueError, match="another period"):
        deliveries.refresh_training_table(
            spark, source, output, end=datetime(2024, 2, 1)
        )


def test_scratch_folders_are_unique_and_under_shared_folder(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings):
        with session_settings(spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
            first = workspace.new_scratch_folder(spark)
            second = workspace.new_scratch_folder(spark)
    assert first != second and first.startswith(str(tmp_path))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
