"""Helpers for comparing Spark results with reference SQL queries and inspecting files."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.definitions import build_definition_query
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import SCHEMAS


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and any additional Arrow tables."""
    with duckdb.connect(
        config={"memory_limit": "3GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    return run_sql(build_definition_query(name), data_dir)


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples.

    Floating-point columns are compared last so that rounding errors rarely affect the order.
    """
    table = result.toArrow() if isinstance(result, DataFrame) else result
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def assert_results_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    assert (
        table.num_rows == expected.num_rows
    ), f"{table.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(to_sorted_rows(table), to_sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def local_path(folder: Folder) -> Path:
    return Path(folder.path.removeprefix("file:"))


def snapshot_files(root: Path) -> dict[str, tuple[int, bytes]]:
    """Return the mtime and content of every file under ``root``, including hidden files."""
    files = (path for path in root.rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): (path.stat().st_mtime_ns, path.read_bytes())
        for path in files
    }


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
