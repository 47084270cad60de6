"""Path utilities for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def literal(location: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Hash the path, size and modification time of every file matching a glob, recursing into directories."""
    files_df = spark.read.load(
        list(map(literal, glob(spark, pattern))), "binaryFile", recursiveFileLookup=True
    )
    file_hash = F.xxhash64("path", "length", "modificationTime")
    n_files, digest = files_df.agg(F.count("*"), F.hex(F.bit_xor(file_hash))).first()
    return f"{n_files}-{digest}"


def publish(spark: SparkSession, staging_path: str, location: str) -> None:
    """Rename staged output to its final location, which must not already exist."""
    file_system, target = resolve(spark, location)
    if file_system.exists(target):
        raise FileExistsError(location)
    if not file_system.rename(resolve(spark, staging_path)[1], target):
        raise OSError(f"could not rename {staging_path} to {location}")
