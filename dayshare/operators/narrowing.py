"""Downcast numeric columns to the narrowest type that fits their values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT_MAX = (2 - 2**-23) * 2.0**127


def infer_narrowest_types(df: DataFrame) -> DataFrame:
    """Return each numeric column's minimum, maximum and the narrowest type whose range strictly contains both.

    Downcasting a double to a float preserves magnitude but only about seven significant digits.
    All-null columns keep their type.
    """
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
            _smallest_type(F.min(name), F.max(name), dtype).alias("narrow_type"),
        )
        for name, dtype in df.dtypes
        if dtype in (*INTEGER_BITS, "float", "double")
    ]
    return df.agg(F.array(*column_stats).alias("choices")).select(F.inline("choices"))


def _smallest_type(min_value: Column, max_value: Column, dtype: str) -> Column:
    if dtype in INTEGER_BITS:
        ranges = {
            name: (-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
            for name, bits in INTEGER_BITS.items()
        }
    else:
        ranges = {"float": (-FLOAT_MAX, FLOAT_MAX)}
    candidates = [
        F.when((min_value > lower) & (max_value < upper), name)
        for name, (lower, upper) in ranges.items()
    ]
    return F.coalesce(*candidates, F.lit(dtype))


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in ``dtypes``, leaving the others unchanged."""
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
    )
