"""Comparing results with SQL statements that DuckDB runs over the same files."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dayshare.sources.schemas import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in an in-process database that has a view for each input table in the folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a result has the statement's columns, types and rows, in any order of rows."""
    assert_same_rows(result, run_sql(statement, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables are equal up to the order of rows and the last digits of doubles."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        found, wanted = actual[name], expected[name]
        assert found.is_null().equals(wanted.is_null()), f"nulls differ in {name}"
        if pa.types.is_floating(found.type):
            np.testing.assert_allclose(
                found.to_numpy(), wanted.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert found.equals(wanted), f"values differ in {name}"


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as text:
        frame.explain()
    return text.getvalue()


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in exact_first])
