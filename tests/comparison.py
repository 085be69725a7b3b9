"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ritornel.schemas import CATALOG_TABLES

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

# Values on a rounding boundary may differ between engines in the sixth decimal place.
FLOAT_TOLERANCE = 1.001e-6


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the directory's tables and return its rows."""
    return connect(data_dir).sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, 0 if isinstance(value, float) else value) for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=FLOAT_TOLERANCE)
    return actual == expected


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = collect_sorted_rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _fetch_expected_rows(df: DataFrame, data_dir: str, sql: str) -> list[tuple]:
    """Assert that the query's schema matches the DataFrame's, then return the query's rows."""
    relation = connect(data_dir).sql(sql)
    types = [
        SPARK_TYPES.get(str(sql_type), str(sql_type)) for sql_type in relation.types
    ]
    expected_dtypes = list(zip(relation.columns, types))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    return relation.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    assert_same_rows(df, _fetch_expected_rows(df, data_dir, sql))


def assert_matches_sql_up_to_new_ids(
    df: DataFrame, data_dir: str, sql: str, id_column: str
) -> None:
    """Like ``assert_matches_sql``, but IDs above the existing maximum may be remapped one-to-one.

    The new IDs must be stable when the DataFrame is re-evaluated.
    """
    tables_with_id = [
        name for name, table in CATALOG_TABLES.items() if id_column in table.columns
    ]
    max_id_subqueries = ", ".join(
        f"(SELECT max({id_column}) FROM {name})" for name in tables_with_id
    )
    ((max_id,),) = fetch_rows(data_dir, f"SELECT greatest(0, {max_id_subqueries})")
    id_index = df.columns.index(id_column)

    def group_by_id(rows: list[tuple]) -> Counter:
        groups = defaultdict(Counter)
        for row in rows:
            groups[row[id_index]][row[:id_index] + row[id_index + 1 :]] += 1
        return Counter(
            (min(row_id, max_id + 1), frozenset(counts.items()))
            for row_id, counts in groups.items()
        )

    actual = collect_sorted_rows(df)
    assert group_by_id(actual) == group_by_id(_fetch_expected_rows(df, data_dir, sql))
    assert collect_sorted_rows(df.select("*")) == actual
