"""Tests for reading, storing and exporting tables."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from dayshare.sources import schemas, workspace
from dayshare.sources.csv_files import export_forecast, format_export_name, read_export
from dayshare.sources.store import StoredTable
from dayshare.sources.tables import read_table, create_small_dataframe
from tests.building import day, make_history_df
from tests.comparing import assert_same_rows

EXPORT_TIMESTAMP = datetime(2022, 3, 4, 12, 5, 6)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    df = (
        make_history_df(spark, [day("2021-01-04")])
        .drop("monthly")
        .withColumn("wd", F.col("wd").cast("string"))
    )
    df.write.parquet(f"{tmp_path}/phase_history.parquet")
    with pytest.raises(
        schemas.SchemaError,
        match="'wd' is string, not int; column 'monthly' is missing",
    ):
        read_table(spark, str(tmp_path), "phase_history")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="forecasts.parquet"):
        read_table(spark, str(tmp_path), "forecasts")


def test_read_table_accepts_extra_and_reordered_columns(spark, tmp_path):
    df = make_history_df(spark, [day("2021-01-04")])
    df.select(F.lit(1).alias("extra"), *reversed(df.columns)).write.parquet(
        f"{tmp_path}/phase_history.parquet"
    )
    assert_same_rows(read_table(spark, str(tmp_path), "phase_history"), df)


def test_rejects_csv_with_swapped_columns(spark, tmp_path):
    (tmp_path / "norm_params.csv").write_text(
        'country,brand,month,norm_fit\nX,A,1,"[1, 2]"\n'
    )
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "norm_params").collect()


@pytest.mark.parametrize(
    ("brand", "is_split"), [('"say ""hi"", twice"', True), ('"two\nlines"', False)]
)
def test_csv_is_splittable_unless_it_has_multiline_fields(
    spark, tmp_path, brand, is_split
):
    row = f'{brand},X,1,"[{"1, " * 100}2]"\n'
    (tmp_path / "norm_params.csv").write_text(
        "brand,country,month,norm_fit\n" + row * 20_000
    )
    df = read_table(spark, str(tmp_path), "norm_params")
    assert [
        group["count"] for group in df.groupBy("brand", "norm_fit").count().collect()
    ] == [20_000]
    assert (df.select(F.spark_partition_id()).distinct().count() > 1) == is_split


def test_overwriting_table_replaces_rows(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/odd [name]")
    first_version_df = table.write(spark.range(3))
    table.write(table.read().withColumn("id", F.col("id") + 10))
    assert ids(table.read()) == [10, 11, 12]
    assert ids(first_version_df) == [0, 1, 2]
    assert [Path(version_dir).name[:9] for version_dir in table.superseded()] == [
        "000000001"
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.write(spark.range(3))
    with pytest.raises((SparkRuntimeException, Py4JJavaError)):
        table.write(
            spark.range(100).select(
                F.expr("if(id < 99, id, raise_error('stopped')) AS id")
            )
        )
    assert ids(table.read()) == [0, 1, 2]
    assert table.superseded() == []
    table.write(spark.range(1))
    assert ids(table.read()) == [0]


def test_partitions_are_overwritten_independently(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for partition, start_id in (("a", 0), ("b", 5), ("a", 8)):
        table.write(spark.range(start_id, start_id + 1), partition)
    assert ids(table.read()) == [5, 8]
    assert table.has("a") and not table.has("c")


def test_export_round_trip_is_lossless(spark, tmp_path):
    # Synthetic names that exercise CSV writer edge cases.
    names = [
        "a,b",
        'say "hi"',
        " padded ",
        "Жель",
        "",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#note",
        "null",
    ]
    records = [
        {
            "country": name,
            "brand": name,
            "date": date(2022, 1, 3),
            "prediction": 0.1 + 0.2,
        }
        for name in names
    ]
    forecast_df = create_small_dataframe(spark, records, schemas.PREDICTIONS)
    export_name = export_forecast(
        forecast_df.withColumn("year", F.lit(2022)),
        str(tmp_path),
        "final",
        EXPORT_TIMESTAMP,
        12.5,
    )
    assert export_name == "final_2022-03-04-12-05-06_12.5.csv"
    assert (
        next((tmp_path / export_name).glob("part-*"))
        .read_text()
        .startswith("country,brand,date,prediction\n")
    )
    assert_same_rows(read_export(spark, f"{tmp_path}/{export_name}"), forecast_df)


def test_export_does_not_overwrite_existing_export(spark, tmp_path):
    forecast_df = create_small_dataframe(
        spark, [day("2022-01-03", prediction=1.0)], schemas.PREDICTIONS
    )
    export_name = export_forecast(
        forecast_df, str(tmp_path), "final", EXPORT_TIMESTAMP, 1
    )
    with pytest.raises(FileExistsError):
        export_forecast(
            forecast_df.limit(0), str(tmp_path), "final", EXPORT_TIMESTAMP, 1
        )
    export_forecast(forecast_df.limit(0), str(tmp_path), "final", EXPORT_TIMESTAMP, 2)
    assert read_export(spark, f"{tmp_path}/{export_name}").count() == 1


def test_export_name_rejects_path_traversal():
    with pytest.raises(ValueError):
        format_export_name("../final", EXPORT_TIMESTAMP, 1)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file_path] = workspace.materialize(
        spark.range(1, numPartitions=1), "probe"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
