"""Tests for table folders, commits, keyed tables, scratch storage and SQL over named tables."""

import tempfile
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from tests.support import (
    get_executed_plan,
    create_df,
    collect_in_order,
    sort_rows,
    collect_sorted,
)
from tillbook.concurrency import run_concurrently
from tillbook.session import settings
from tillbook.sources.by_date import read_date_range, write_by_date
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    materialize_job,
    scratch_path,
    scratch_scope,
)
from tillbook.sources.sql import run_sql
from tillbook.sources.tables import TableFolder, append_missing
from tillbook.sources.versions import Change, Version


def create_ids_df(spark, *ids):
    return create_df(spark, "id bigint", [(i,) for i in ids])


def create_failing_df(spark):
    return spark.range(1).select(
        F.raise_error(F.lit("stopped")).cast("bigint").alias("id")
    )


def test_define_replace_and_append(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    folder.replace("t", create_ids_df(spark, 1))
    schema = create_df(spark, "id bigint, name string", []).schema

    folder.define("t", schema)
    assert (folder.read("t").schema, folder.read("t").count()) == (schema, 0)

    for name in "ab":
        appended_df = folder.append(
            "t", create_df(spark, "name string, extra int, id int", [(name, 0, 7)])
        )
    assert collect_sorted(appended_df) == [(7, "a"), (7, "b")]
    assert collect_sorted(folder.replace("t", create_ids_df(spark, 2))) == [(2,)]


def test_create_if_absent_preserves_complete_table_from_any_writer(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    pq.write_table(create_ids_df(spark, 1).toArrow(), folder.path("one_file"))
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        create_ids_df(spark, 1).write.parquet(folder.path("foreign"))
        folder.create_if_absent("own", create_ids_df(spark, 1))
    assert not list(tmp_path.rglob("_SUCCESS"))

    for name in "one_file", "foreign", "own":
        assert collect_sorted(
            folder.create_if_absent(name, create_failing_df(spark))
        ) == [(1,)]


def test_create_if_absent_rebuilds_after_partial_write(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        folder.create_if_absent("t", create_failing_df(spark))
    # Simulate a part file from a task that committed before the job failed.
    pq.write_table(
        create_ids_df(spark, 1).toArrow(), f"{folder.path('t')}/part-0.parquet"
    )

    assert collect_sorted(folder.create_if_absent("t", create_ids_df(spark, 2))) == [
        (2,)
    ]
    assert collect_sorted(folder.create_if_absent("t", create_failing_df(spark))) == [
        (2,)
    ]


def test_append_missing_completes_interrupted_append(spark, tmp_path):
    for ids in [9], [1], [1, 1, 2], [1, 1, 2]:
        append_missing(str(tmp_path), create_ids_df(spark, *ids), "id")
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [(1,), (1,), (2,), (9,)]


def test_compaction_limits_folder_count_across_commits(spark, tmp_path):
    folder_counts = []
    for number in range(1, 34):
        version = Version.latest(spark, str(tmp_path)).commit(
            Change({"t": create_ids_df(spark, number)})
        )
        assert version.number == number
        folder_counts.append(len(version.folders("t")))
    assert (max(folder_counts), folder_counts[15], folder_counts[-1]) == (7, 1, 3)
    assert collect_sorted(version.read("t")) == [(number,) for number in range(1, 34)]


def test_commit_is_atomic_across_tables(spark, tmp_path):
    def make_change(log_df, current_df):
        return Change({"log": log_df, "now": current_df}, clear=["now"])

    root = str(tmp_path)
    v1 = Version.latest(spark, root).commit(
        make_change(create_ids_df(spark, 1), create_ids_df(spark, 1))
    )
    with pytest.raises(Exception, match="stopped"):
        v1.commit(make_change(create_ids_df(spark, 9), create_failing_df(spark)))
    assert Version.latest(spark, root) == v1

    v1.commit(make_change(create_ids_df(spark, 2), create_ids_df(spark, 2)))
    with pytest.raises(FileExistsError):
        v1.commit(make_change(create_ids_df(spark, 9), create_ids_df(spark, 9)))

    v2 = Version.latest(spark, root)
    assert (collect_sorted(v2.read("log")), collect_sorted(v2.read("now"))) == (
        [(1,), (2,)],
        [(2,)],
    )
    assert collect_sorted(v1.read("now")) == [(1,)]


def test_keyed_table_applies_upserts_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "t", ["key"], max_pending=2)
    schema, expected = "key string, step int", [
        ("twice", 0),
        ("twice", 0),
        ("kept", 0),
        (None, 0),
    ]
    table.create_if_absent(create_df(spark, schema, expected))
    table.create_if_absent(create_df(spark, schema, []))

    for step, keys in enumerate([["a", None], ["a"], ["twice", "a"], [None]], start=1):
        changes = [(key, step) for key in keys]
        table.upsert(create_df(spark, schema, changes))
        expected = [row for row in expected if row[0] not in keys] + changes
        assert collect_sorted(table.read()) == sort_rows(expected)
    assert len(Version.latest(spark, table.root).folders("t_upserts")) == 1

    with pytest.raises(ValueError, match="has the columns"):
        table.upsert(create_df(spark, "key string, step double", [("a", 0.5)]))


def test_read_date_range_prunes_month_partitions(spark, tmp_path):
    days = [
        date(2024, month, day)
        for month, day in [(7, 31), (8, 1), (8, 9), (9, 2), (9, 3)]
    ]
    df = create_df(spark, "day date", [(day,) for day in [*days, None]])
    path = str(tmp_path / "days")
    write_by_date(df, path, "day")
    [july_file] = tmp_path.glob("days/*2024-07*/*.parquet")
    july_file.write_bytes(b"Made-up damage, which fails any read of this month.")

    in_range_df = read_date_range(spark, path, df.schema, "day", days[2], days[3])

    assert collect_sorted(in_range_df) == [(days[2],), (days[3],)]
    assert "GreaterThanOrEqual(day,2024-08-09)" in get_executed_plan(in_range_df)


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    def create_scratch_file():
        return Path(
            urlparse(materialize(create_ids_df(spark, 1), "test").inputFiles()[0]).path
        )

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_file = run_concurrently(spark, {"file": create_scratch_file})["file"]
        assert scoped_file.exists()

    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or tempfile.gettempdir()
    assert unscoped_file.is_relative_to(urlparse(shared_dir).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_materialize_job_deletes_intermediates_and_preserves_session_config(spark):
    intermediate_dfs = []
    initial_config = (spark.conf.getAll, spark.sparkContext.getCheckpointDir())

    def run_job():
        intermediate_dfs.append(
            materialize(create_ids_df(spark, 1, 1).distinct(), "step")
        )
        return intermediate_dfs[0]

    assert collect_sorted(materialize_job(spark, "result", run_job)) == [(1,)]
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()
    assert (spark.conf.getAll, spark.sparkContext.getCheckpointDir()) == initial_config


def test_scratch_path_requires_shared_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        scratch_path(mock_spark, "test")


def test_run_sql_resolves_named_tables_and_preserves_temp_views(spark):
    create_ids_df(spark, 99).createOrReplaceTempView("t")
    query = """
        WITH large AS (SELECT id FROM t WHERE id > (SELECT min(id) FROM t))
        SELECT id, '{}' || :word FROM large ORDER BY id DESC;
    """
    result_df = run_sql(
        spark, query, {"t": create_ids_df(spark, 1, 2, 3)}, {"word": "it's"}
    )
    assert collect_in_order(result_df) == [(3, "{}it's"), (2, "{}it's")]
    assert [view.name for view in spark.catalog.listTables()] == ["t"]
    assert collect_sorted(spark.table("t")) == [(99,)]
    with pytest.raises(ParseException):
        run_sql(spark, "DROP VIEW t", {"t": create_ids_df(spark, 1)})
    spark.catalog.dropTempView("t")
