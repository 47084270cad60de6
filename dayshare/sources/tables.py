"""Batch and streaming readers for the input tables in a data directory."""

from collections.abc import Collection, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from dayshare.sources import files, schemas
from dayshare.sources.csv_files import read_csv
from dayshare.sources.store import StoredTable

# Per-type sentinels that never occur in input data. Streaming reads use them to detect columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "string": r"'\u0000absent'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.7976931348623157E308D",
    "date": "DATE '9999-12-30'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 00:00:00'",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read a table with its declared schema from ``NAME.parquet``, ``NAME.csv`` or the stored table ``NAME``.

    Columns outside the schema are dropped unless listed in ``optional``.
    """
    path = f"{data_dir}/{name}"
    schema = schemas.TABLES[name]
    if files.exists(spark, f"{path}.parquet"):
        return _validate_and_select(
            spark.read.parquet(files.literal(f"{path}.parquet")), schema, path, optional
        )
    if files.exists(spark, f"{path}.csv"):
        return read_csv(spark, f"{path}.csv", schema)
    if files.exists(spark, path):
        return _validate_and_select(
            StoredTable(spark, path).read(), schema, path, optional
        )
    raise FileNotFoundError(
        f"{data_dir} holds no {name}.parquet, {name}.csv or stored table {name}"
    )


def table_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint of the given tables' files for change detection."""
    return files.fingerprint(
        spark, f"{files.literal(data_dir)}/{{{','.join(names)}}}{{,.parquet,.csv}}"
    )


def _validate_and_select(
    df: DataFrame, schema: StructType, source: str, optional: Collection[str]
) -> DataFrame:
    """Validate the schema, then select the declared columns and any optional ones present.

    Passing the declared schema to Spark's Parquet reader would silently fill missing columns with nulls.
    """
    schemas.check_schema(df.schema, schema, source)
    columns = [*schema.names, *(name for name in optional if name in df.columns)]
    return df if df.columns == columns else df.select(*columns)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read an input table as a Parquet file stream.

    The table must exist, but may be an empty directory. Missing columns and type mismatches raise an error
    naming the column: immediately if visible in the current schema, otherwise in the batch that reads that
    column from an invalid file.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = schemas.TABLES[name]
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{data_dir} holds no {name}.parquet")
    if spark.read.schema(schema).parquet(files.literal(path)).inputFiles():
        schemas.check_schema(
            spark.read.parquet(files.literal(path)).schema, schema, path
        )

    # The reader fills a missing column with its default value, or with nulls if it has none.
    fields = [
        StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": _get_sentinel(f)})
        for f in schema
    ]
    reader = spark.readStream.schema(StructType(fields)).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(f"{files.literal(data_dir)}/{{{name}.parquet}}").select(
        *map(_require_column, schema)
    )


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _require_column(field: StructField) -> Column:
    error = F.raise_error(
        F.format_string(f"%s: column '{field.name}' is missing", "_metadata.file_path")
    )
    value = F.col(field.name)
    return (
        F.when(value == F.expr(_get_sentinel(field)), error)
        .otherwise(value)
        .alias(field.name)
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a job report, without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )
