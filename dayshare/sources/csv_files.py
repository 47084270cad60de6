"""Read and write RFC 4180 CSV, preserving string values exactly."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayshare.sources import files, schemas

logger = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Export file name format: NAME_yyyy-MM-dd-HH-mm-ss_SCORE.csv.
_EXPORT_NAME = "{name}_{timestamp:%Y-%m-%d-%H-%M-%S}_{score}.csv"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema; a mismatched header or a malformed value fails the job.

    An empty field is null and a quoted empty field is the empty string. Files are split across tasks
    unless an initial scan finds a multiline quoted field, in which case each file is read by one task.
    """
    path = files.literal(path)
    is_multiline = (
        not spark.read.text(path)
        .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
        .isEmpty()
    )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    # With the default nullValue, Spark would read quoted empty fields as null too.
    return reader.csv(
        path,
        nullValue="\0",
        multiLine=is_multiline,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_csv(df: DataFrame, path: str, supersede: bool = False) -> None:
    """Atomically write a directory of CSV part files, each with a header.

    Fails if the path exists, unless ``supersede`` is set: existing output is then renamed to ``_superseded-ID-NAME``.
    """
    spark = df.sparkSession
    attempt_id = uuid.uuid4().hex
    if not supersede and files.exists(spark, path):
        raise FileExistsError(path)
    parent_dir, separator, name = path.rpartition("/")
    staging_path = f"{parent_dir}{separator}_draft-{attempt_id}"
    df.write.options(**_CSV_OPTIONS).csv(staging_path)
    if supersede and files.exists(spark, path):
        files.publish(
            spark, path, f"{parent_dir}{separator}_superseded-{attempt_id}-{name}"
        )
    files.publish(spark, staging_path, path)


def format_export_name(name: str, timestamp: datetime, score: float | str) -> str:
    """Return the file name for a forecast export."""
    file_name = _EXPORT_NAME.format(name=name, timestamp=timestamp, score=score)
    if "/" in file_name or ":" in file_name:
        raise ValueError(f"an export's name cannot hold '/' or ':': {file_name}")
    return file_name


def export_forecast(
    forecast: DataFrame,
    output_dir: str,
    name: str,
    timestamp: datetime,
    score: float | str,
) -> str:
    """Write country, brand, date and prediction to a new export in ``output_dir``, and return its file name."""
    file_name = format_export_name(name, timestamp, score)
    write_csv(forecast.select(*schemas.PREDICTIONS.names), f"{output_dir}/{file_name}")
    logger.info("exported %s to %s", file_name, output_dir)
    return file_name


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported forecast."""
    return read_csv(spark, path, schemas.PREDICTIONS)
