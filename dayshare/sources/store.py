"""Versioned Parquet tables with atomic replace and append, so jobs can be interrupted safely."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dayshare.sources import files

WHOLE_TABLE = "all"


class StoredTable:
    """A table of one or more versioned parts, stored as ``PATH/PART/VERSION/``.

    Each write creates a new version directory and is committed by Spark's ``_SUCCESS`` marker.
    Readers use the latest committed version of each part, so reruns are idempotent and an
    interrupted write leaves the previous version readable. Files are never overwritten or
    deleted. Concurrent writes to the same part are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def parts(self) -> dict[str, str]:
        """Map each committed part's name to its current version directory."""
        return self._current("*")

    def has(self, part: str = WHOLE_TABLE) -> bool:
        """Return whether a part has a committed version."""
        return self.version(part) is not None

    def version(self, part: str = WHOLE_TABLE) -> str | None:
        """Return a part's current version directory without listing other parts."""
        return self._current(files.literal(part)).get(part)

    def write(
        self,
        df: DataFrame,
        part: str = WHOLE_TABLE,
        partition_by: Sequence[str] = (),
        compact: bool = False,
    ) -> DataFrame:
        """Add or replace a part and return a DataFrame backed by the written files.

        Use ``compact`` for tables with many double columns. It disables dictionary encoding for them,
        which is slow, and uses Zstandard, which also compresses repeated values.
        """
        next_version = _number(self.version(part)) + 1
        version_dir = f"{self.path}/{part}/{next_version:09d}-{uuid.uuid4().hex[:12]}"
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if compact:
            options["compression"] = "zstd"
            options |= {
                f"parquet.enable.dictionary#{name}": "false"
                for name, dtype in df.dtypes
                if dtype == "double"
            }
        df.write.options(**options).parquet(
            version_dir, partitionBy=list(partition_by) or None
        )
        return self.spark.read.schema(df.schema).parquet(files.literal(version_dir))

    def read(
        self, parts: Iterable[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current version of the given parts (default: all). Empty partitioned parts require ``schema``."""
        paths = (
            list(self.parts().values())
            if parts is None
            else list(map(self.version, parts))
        )
        if not paths or None in paths:
            raise FileNotFoundError(f"no finished table at {self.path}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*map(files.literal, paths))

    def superseded(self) -> list[str]:
        """List superseded version directories, which are safe to delete once their readers have finished."""
        current = self.parts()
        paths = files.glob(self.spark, f"{files.literal(self.path)}/*/*")
        return [
            path
            for path in paths
            if _number(path) < _number(current.get(path.split("/")[-2]))
        ]

    def _current(self, part_pattern: str) -> dict[str, str]:
        markers = files.glob(
            self.spark, f"{files.literal(self.path)}/{part_pattern}/*/_SUCCESS"
        )
        return {marker.split("/")[-3]: marker.rpartition("/")[0] for marker in markers}


def _number(version_dir: str | None) -> int:
    return int(version_dir.rpartition("/")[2].partition("-")[0]) if version_dir else 0
