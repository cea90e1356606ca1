from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, raise_error

from orderlens.session import run_concurrently
from orderlens.sources import files, scratch
from orderlens.sources.change_log import ChangeLog
from orderlens.sources.merge import replace_keys
from orderlens.sources.store import Store, TableNotReadyError
from tests.support import assert_same_rows, list_data_files, get_executed_plan

ROWS = [("2024-01", 1), ("2024-01", 2), ("2024-02", 3), ("2024-03", 4)]


def table(spark, rows):
    return spark.createDataFrame(rows, "month string, id int")


def replace(store, ids, rows):
    keys_df = store.spark.createDataFrame([(row_id,) for row_id in ids], "id int")
    replace_keys(store, "things", keys_df, table(store.spark, rows), "month")


@pytest.fixture
def things(spark, store):
    store.write("things", table(spark, ROWS), partition_by="month")
    return store


@pytest.fixture
def half_published(things, monkeypatch):
    """Simulate a merge that moves row 1 to February but is interrupted after publishing the January partition."""
    original_save = Store._save

    def interrupted_save(self, path, rows, partition_by, overwrite_mode):
        if overwrite_mode != "dynamic":
            return original_save(self, path, rows, partition_by, overwrite_mode)
        original_save(
            self, path, rows.filter("month = '2024-01'"), partition_by, overwrite_mode
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "_save", interrupted_save)
        replace(things, [1], [("2024-02", 1)])
    return things


def test_schema_is_preserved_even_for_empty_table(spark, things):
    assert things.read("things").dtypes == [("month", "string"), ("id", "int")]
    things.write("things", table(spark, []), partition_by="month")
    empty_df = things.read("things")
    assert (empty_df.dtypes, empty_df.count()) == (
        [("month", "string"), ("id", "int")],
        0,
    )


def test_partition_filter_prunes_partitions(things):
    plan = get_executed_plan(things.read("things").filter(col("month") == "2024-02"))
    assert "2024-02" in plan.split("PartitionFilters: [")[1].split("]")[0]


def read_stored_ids(store):
    """Return the sorted IDs from all data files in the store, including superseded versions."""
    paths = Path(store.root).rglob("part-*.parquet")
    return sorted(
        row_id
        for path in paths
        for row_id in pq.ParquetFile(path).read()["id"].to_pylist()
    )


def test_failed_write_preserves_previous_state(spark, things):
    failing_df = spark.range(0, 100, 1, 4).withColumn(
        "check", assert_true(col("id") < 99).cast("int")
    )
    for name in ("things", "new_things"):
        with pytest.raises(Exception, match="is not true"):
            things.write(name, failing_df)
    assert_same_rows(things.read("things"), ROWS)
    assert not things.has("new_things")
    with pytest.raises(TableNotReadyError):
        things.read("new_things")


def test_overwriting_table_from_itself_writes_data_once(things):
    for _ in range(2):
        things.write("things", things.read("things").withColumn("id", col("id") + 10))
    assert_same_rows(
        things.read("things"), [(month, row_id + 20) for month, row_id in ROWS]
    )
    assert read_stored_ids(things) == [11, 12, 13, 14, 21, 22, 23, 24]


def test_merge_does_not_rewrite_unaffected_partitions(things):
    march_files = list_data_files(things, "things", "month=2024-03")
    replace(things, [1, 9], [("2024-02", 1), ("2024-04", 9)])
    assert_same_rows(things.read("things"), [*ROWS[1:], ("2024-02", 1), ("2024-04", 9)])
    assert list_data_files(things, "things", "month=2024-03") == march_files


def test_merge_leaves_no_duplicate_rows_on_disk(things):
    replace(things, [1], [("2024-02", 1)])
    assert read_stored_ids(things) == [1, 2, 3, 4]


def test_interrupted_marker_write_preserves_previous_version(
    spark, things, monkeypatch
):
    original_write_marker = files.write_marker

    def interrupted_write_marker(session, path, text):
        original_write_marker(session, path, text[:20])
        raise KeyboardInterrupt

    monkeypatch.setattr(files, "write_marker", interrupted_write_marker)
    with pytest.raises(KeyboardInterrupt):
        things.write("things", table(spark, []))
    assert_same_rows(things.read("things"), ROWS)


def test_merge_empties_and_repopulates_partition_without_rewriting_others(things):
    january_files = list_data_files(things, "things", "month=2024-01")
    replace(things, [3], [])
    assert_same_rows(things.read("things"), [row for row in ROWS if row[1] != 3])
    replace(things, [4], [("2024-02", 4)])
    assert_same_rows(things.read("things"), [*ROWS[:2], ("2024-02", 4)])
    assert list_data_files(things, "things", "month=2024-01") == january_files


def test_change_log_reads_are_consistent_across_compaction(spark, store):
    log, expected = ChangeLog(store, "things", "id", min_batches=2, max_batches=3), {}
    for batch_id, rows in enumerate(
        [ROWS, [("gone", 1)], [("2024-05", 2)], [("2024-06", 1)], [("gone", 3)]]
    ):
        for _ in range(2):
            log.append(table(spark, rows), batch_id, is_present=col("month") != "gone")
        expected |= {row_id: month for month, row_id in rows}
        assert_same_rows(
            log.read(),
            [(month, row_id) for row_id, month in expected.items() if month != "gone"],
        )
    assert store.read("things_changes").count() <= 2


def test_scratch_scope_cleans_up_tables_including_those_from_worker_threads(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_data_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_data_dir(scratch.materialize(spark.range(3)))
        )
        with scratch.temporarily(spark.range(3)) as temp_df:
            temp_dir = get_data_dir(temp_df)
        assert scoped_dir.exists() and not temp_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_interrupted_publish_blocks_reads_until_next_merge_completes_it(half_published):
    with pytest.raises(TableNotReadyError):
        half_published.read("things")
    replace(half_published, [], [])
    assert_same_rows(half_published.read("things"), [*ROWS[1:], ("2024-02", 1)])


def test_full_overwrite_discards_interrupted_publish(spark, half_published):
    half_published.write("things", table(spark, ROWS[:1]), partition_by="month")
    half_published.finish_rewrite("things")
    assert_same_rows(half_published.read("things"), ROWS[:1])


@pytest.mark.parametrize("name", ["", "..", "../elsewhere", "a/b", "*"])
def test_rejects_unsafe_table_names(spark, store, name):
    with pytest.raises(ValueError):
        store.write(name, spark.range(1))


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({scratch.CHECKPOINT_DIR_KEY: str(tmp_path)})
    input_files = scratch.materialize(spark.range(3)).inputFiles()
    assert input_files and all(
        tmp_path in Path(file.removeprefix("file://")).parents for file in input_files
    )


def test_cluster_session_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch.tempfile, "tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert Path(scratch.get_shared_folder(session)).parent == tmp_path
    assert [None, scratch.get_shared_folder(session)] == dirs


def test_row_count_includes_nulls_and_duplicates_and_survives_failed_write(
    spark, store
):
    with pytest.raises(TableNotReadyError):
        store.row_count("ids")
    ids_df = spark.createDataFrame([("a",), ("a",), ("",), (None,)], "id string")
    store.write("ids", ids_df)
    with pytest.raises(Exception, match="disk full"):
        store.write(
            "ids",
            ids_df.limit(1).withColumn("id", raise_error("disk full").cast("string")),
        )
    assert store.row_count("ids") == 4
    store.write("ids", ids_df.limit(0))
    assert store.row_count("ids") == 0


def test_row_count_reflects_partition_rewrites_and_appends(spark, store):
    sales_df = spark.createDataFrame(
        [(1, "2024-01"), (2, "2024-02"), (3, "2024-02")], "id int, month string"
    )
    store.write("sales", sales_df)
    for expected_count in (2, 1):
        store.rewrite(
            "sales", sales_df.filter(col("id") <= expected_count), "month", ["2024-02"]
        )
        assert store.row_count("sales") == expected_count
    for batch_id in (1, 2):
        store.append_batch("arrived", sales_df, batch_id)
        assert store.row_count("arrived") == 3 * batch_id
