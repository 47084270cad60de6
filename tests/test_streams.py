"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dayshare.operators.feed import get_rejected_rows
from dayshare.queries import streams, streams_sql
from dayshare.sources import schemas
from dayshare.sources.store import StoredTable
from dayshare.sources.tables import read_table, create_small_dataframe, stream_table
from dayshare.streaming.jobs import FeedIngest, RunningScore
from dayshare.streaming.sink import STATE_SETTINGS, RunningTable
from tests.building import make_edge_case_tables, day, write_file, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan

STREAMED_TABLES = {
    "stream_feed_ingest": "phase_feed",
    "stream_month_sum_check": "phase_feed",
    "stream_forecast_score": "forecasts",
    "stream_horizon_features": "phase_horizon",
}


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name, table
):
    query = getattr(streams, name)
    reference_sql = getattr(streams_sql, name.upper())
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path, phase_history=tables["phase_history"])
    output_dir = f"{tmp_path}/out"
    files = [tmp_path / f"{table}.parquet" / f"{index}.parquet" for index in range(3)]
    original_add = RunningTable.add

    def add_then_fail_before_commit(self, batch_df, batch_id):
        original_add(self, batch_df, batch_id)
        raise InterruptedError

    write_file(files[0], table, tables[table][0::3])
    assert_matches_sql(query(spark, data_dir, output_dir), reference_sql, data_dir)

    write_file(files[1], table, tables[table][1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RunningTable, "add", add_then_fail_before_commit)
        query(spark, data_dir, output_dir)

    write_file(files[2], table, tables[table][2::3])
    backdated_mtime = files[0].stat().st_mtime - 10**8
    os.utime(files[2], (backdated_mtime, backdated_mtime))
    assert_matches_sql(query(spark, data_dir, output_dir), reference_sql, data_dir)
    assert_matches_sql(query(spark, data_dir, output_dir), reference_sql, data_dir)


def test_ingest_processes_micro_batches_and_quarantines_rejected_rows(spark, tmp_path):
    records = make_edge_case_tables()["phase_feed"]
    (tmp_path / "phase_feed.parquet").mkdir()
    job = FeedIngest(
        stream_table(spark, str(tmp_path), "phase_feed", bytes_per_batch=1),
        f"{tmp_path}/out",
    )
    assert job.result().count() == 0
    for index in range(3):
        write_file(
            tmp_path / "phase_feed.parquet" / f"{index}.parquet",
            "phase_feed",
            records[index::3],
        )

    queries = job.start(every="100 milliseconds")
    for query in queries:
        query.processAllAvailable()
        query.stop()

    batches = [batch for batch in queries[0].recentProgress if batch.numInputRows]
    assert (
        len(batches) == 3
        and "rocksdbPutCount" in batches[0].stateOperators[0].customMetrics
    )
    assert not [key for key in STATE_SETTINGS if spark.conf.get(key, None)]
    assert_matches_sql(
        FeedIngest.read(spark, f"{tmp_path}/out"),
        streams_sql.STREAM_FEED_INGEST,
        str(tmp_path),
    )
    assert_same_rows(
        job.rejected(),
        get_rejected_rows(read_table(spark, str(tmp_path), "phase_feed")),
    )


def test_running_table_is_compacted_and_idempotent_on_replay(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = RunningTable(spark, str(tmp_path), sum_by_id, batches_per_snapshot=2)
    for batch_id in (0, 0, 1, 2, 2, 3, 4, 5):
        table.add(
            spark.range(1, numPartitions=1).withColumn(
                "n", F.lit(10**batch_id).cast("long")
            ),
            batch_id,
        )
    assert table.read().first().n == 111111
    assert len(table.read().inputFiles()) == 2


def test_append_only_table_is_compacted_and_lists_partitions_once(
    spark, tmp_path, monkeypatch
):
    table = RunningTable(spark, str(tmp_path), batches_per_snapshot=2)
    table.add(spark.range(1), 0)
    with monkeypatch.context() as patch:
        patch.delattr(StoredTable, "parts")
        for batch_id in (1, 1, 2, 3, 3, 4, 5, 5, 6):
            table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(row.id for row in table.read().collect()) == list(range(7))
    assert len(table.read().inputFiles()) == 3


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_error_names_missing_table_or_column(spark, tmp_path, name, table):
    query = getattr(streams, name)
    data_dir = write_tables(tmp_path, phase_history=[])
    with pytest.raises(FileNotFoundError, match=table):
        query(spark, data_dir)
    create_small_dataframe(spark, [], schemas.TABLES[table]).drop(
        "brand"
    ).write.parquet(f"{data_dir}/{table}.parquet")
    with pytest.raises(schemas.SchemaError, match="column 'brand' is missing"):
        query(spark, data_dir)


@pytest.mark.parametrize("column", ["phase", "brand"])
def test_stream_fails_when_later_file_is_missing_column(spark, tmp_path, column):
    feed_dir = tmp_path / "phase_feed.parquet"
    write_file(
        feed_dir / "0.parquet", "phase_feed", make_edge_case_tables()["phase_feed"]
    )
    pq.write_table(
        pq.read_table(feed_dir / "0.parquet").drop_columns(column),
        feed_dir / "1.parquet",
    )
    with pytest.raises(
        StreamingQueryException, match=f"1.parquet: column '{column}' is missing"
    ):
        streams.stream_month_sum_check(spark, str(tmp_path))


def test_labels_are_materialized_once_and_pruned_to_batch_month(
    spark, awkward_dir, tmp_path
):
    batch_df = create_small_dataframe(
        spark, [day("2021-05-04", forecast_name="f", prediction=0.5)], schemas.FORECASTS
    )
    for _ in range(2):
        job = RunningScore(
            batch_df,
            read_table(spark, awkward_dir, "phase_history"),
            str(tmp_path),
            "unchanged",
        )
        plan = get_physical_plan(job.contribute(batch_df, 0))
    assert (
        re.search(r"PartitionFilters: \[[^]]*= of_2021_5", plan)
        and "EqualTo(_bucket" in plan
    )
    assert "phase_history" not in plan and len(list(tmp_path.glob("labels/*/*"))) == 1
