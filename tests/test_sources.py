from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quakesift.operators.joins import filter_by_key_ranges
from quakesift.runtime import (
    CHECKPOINT_DIR_KEY,
    new_temp_path,
    measure_size,
    get_shared_dir,
    create_small_df,
)
from quakesift.sources.csv_files import MULTILINE_KEY, read_csv, write_csv
from quakesift.sources.files import move
from quakesift.sources.ledger import cluster_by
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, get_physical_plan, stopped_while_writing


@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_STRINGS, [text for text in EDGE_CASE_STRINGS if "\n" not in text]],
)
def test_csv_round_trip_distinguishes_null_from_empty_string(spark, tmp_path, texts):
    df = spark.createDataFrame(
        [(1, None, 2), *((None, text, 3) for text in texts)],
        "a int, text string, b int",
    )
    write_csv(df, str(tmp_path / "table"))
    assert_same_rows(read_csv(spark, str(tmp_path / "table"), df.schema), df)


def test_read_csv_splits_file_into_partitions_without_eager_scan(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,text\n" + '1,"say ""x"", then"\n' * 5000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    sc = spark.sparkContext
    sc.setJobGroup("opening a CSV file", "")
    df = read_csv(
        spark, str(tmp_path / "t.csv"), StructType.fromDDL("a int, text string")
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("opening a CSV file"))
    stage_ids = [stage_id for job in jobs for stage_id in job.stageIds]
    assert sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids) <= 1
    assert (
        df.count() == 5000
        and df.select(F.spark_partition_id()).distinct().count() >= 10
    )


@pytest.mark.parametrize(
    "content", ['a,text\n1,"two\nlines"\n', 'text,a\n"two\nlines",1\n']
)
def test_quoted_newline_requires_multiline_option(spark, tmp_path, content):
    (tmp_path / "t.csv").write_text(content)
    read = partial(
        read_csv,
        spark,
        str(tmp_path / "t.csv"),
        StructType.fromDDL("a int, text string"),
    )
    for action in (read().select("text").collect, read().count):
        with pytest.raises(Exception, match=MULTILINE_KEY):
            action()
    assert_same_rows(read(multi_line=True), [(1, "two\nlines")])
    spark.conf.set(MULTILINE_KEY, "true")
    assert_same_rows(read(), [(1, "two\nlines")])


def test_csv_round_trip_handles_empty_table(spark, tmp_path):
    df = create_small_df(spark, [], "a int, text string")
    write_csv(df, str(tmp_path / "table"), single_file=True)
    assert read_csv(spark, str(tmp_path / "table"), df.schema).collect() == []


def test_csv_columns_are_resolved_by_name_or_inferred(spark, tmp_path):
    path = tmp_path / "train_labels.csv"
    path.write_text("note,damage_grade,building_id\nx,2,5000000000\ny,,6\n")
    assert_same_rows(
        read_table(spark, str(tmp_path), "train_labels"),
        [(5_000_000_000, 2), (6, None)],
    )
    assert [dtype for _, dtype in read_csv(spark, str(path)).dtypes] == [
        "string",
        "int",
        "bigint",
    ]


def test_csv_type_mismatch_raises(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a\n1\nten\n")
    with pytest.raises(Exception, match="does not fit its columns.*ten"):
        read_csv(spark, str(tmp_path / "t.csv"), StructType.fromDDL("a int")).collect()


def test_error_names_missing_table_or_column(spark, tmp_path):
    (tmp_path / "train_labels.csv").write_text("building_id\n1\n")
    spark.range(1).toDF("building_id").write.parquet(
        str(tmp_path / "submission_format.parquet")
    )
    for table in ("train_labels", "submission_format"):
        with pytest.raises(
            ValueError, match=f"{table}.* is missing the columns: damage_grade"
        ):
            read_table(spark, str(tmp_path), table)
    with pytest.raises(FileNotFoundError, match="test_values"):
        read_table(spark, str(tmp_path), "test_values")


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("t", spark.range(1))
    with stopped_while_writing(store, "t"):
        store.write("t", spark.range(2))
    assert store.read("t").count() == 1
    store.write("t", spark.range(3))
    assert (
        store.read("t").count() == spark.read.parquet(str(tmp_path / "t")).count() == 3
    )


def test_failure_between_moves_during_overwrite_loses_no_data(spark, tmp_path):
    def fail_on_move_to_table_dir(session, source: str, target: str) -> None:
        if target == str(tmp_path / "t"):
            raise RuntimeError("stopped on purpose")
        move(session, source, target)

    store = Store(spark, str(tmp_path))
    store.write("t", spark.range(1))
    with mock.patch(
        "quakesift.sources.store.move", fail_on_move_to_table_dir
    ), pytest.raises(RuntimeError):
        store.write("t", spark.range(2))
    assert store.read("t").count() == 2
    store.write("t", spark.range(3))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3


def test_store_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t"))
    with pytest.raises(FileExistsError):
        Store(spark, str(tmp_path)).write("t", spark.range(1))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 5


def test_write_apart_writes_all_target_tables_including_empty_ones(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    destination = F.expr("IF(id < 2, 'a', 'b')")
    store.write_apart(spark.range(9), destination, ["a", "b", "c"])
    store.write_apart(spark.range(5), destination, ["a", "b", "c"])
    assert [spark.read.parquet(str(tmp_path / name)).count() for name in "abc"] == [
        2,
        3,
        0,
    ]


def test_versions_are_listed_across_bucket_directories(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for version in (3, 499, 500, 12_000):
        store.write("t", spark.range(version, version + 1), version)
    assert [number for number, _ in store.versions("t")] == [12_000, 500, 499, 3]
    assert (store.read("t").first().id, store.read("t", 499).first().id) == (
        12_000,
        499,
    )


def test_key_range_filter_is_pushed_down_to_scan(spark, tmp_path):
    df = Store(spark, str(tmp_path)).write(
        "t", cluster_by(spark.range(-500, 5000), ["id"])
    )
    keys = [*range(-500, -300, 2), *range(4000, 4100)]
    filtered_df = filter_by_key_ranges(
        df, measure_size(create_small_df(spark, [(None,), *zip(keys)], "id long")), "id"
    )
    assert (
        set(keys)
        <= {row.id for row in filtered_df.collect()}
        <= {*range(-500, -300), *range(4000, 4100)}
    )
    assert "PushedFilters: [Or(" in get_physical_plan(filtered_df)


def test_rewriting_existing_version_is_noop(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("t", spark.range(1), version=7)
    assert (
        store.write("t", spark.range(5), version=7).count()
        == store.read_appended("t").count()
        == 1
    )


def mock_cluster_session(checkpoint_dir: str | None) -> mock.Mock:
    sc = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return mock.Mock(sparkContext=sc, conf={CHECKPOINT_DIR_KEY: checkpoint_dir})


def test_temp_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared")
    assert new_temp_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_cluster_session(None))


def test_broadcast_check_accounts_for_row_size(spark):
    assert measure_size(spark.range(40)).fits_broadcast
    assert not measure_size(
        spark.range(40).selectExpr("repeat(string(id), 1000000) AS text")
    ).fits_broadcast
