"""Helpers for comparing query results with expected rows."""

import json
import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from postlens.queries import sql_text
from postlens.schemas import INPUT_TABLES
from tests.brute_force.expected import ExpectedResults


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_column(df: DataFrame, name: str) -> list:
    return [row[name] for row in collect_rows(df)]


def get_formatted_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output via the JVM, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql_text(query_name)).to_arrow_table().to_pylist()


def expected_rows(query_name: str, data_dir: str) -> list[dict]:
    """Return a query's expected rows from its brute-force implementation, falling back to its reference SQL."""
    brute_force = getattr(ExpectedResults(data_dir), query_name, None)
    return (
        list(brute_force()) if brute_force else run_reference_sql(query_name, data_dir)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order, float rounding errors and JSON formatting."""
    actual_sorted, expected_sorted = (
        sorted(
            map(
                _normalize_row,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_sorted, expected_sorted):
        assert list(row) == list(expected_row)
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_equal(row[name], expected_row[name])
        }
        assert not differences, f"(actual, expected) differ as {differences} in {row}"
    assert len(actual_sorted) == len(expected_sorted)


def _normalize_row(row: dict) -> dict:
    def normalize_json(text: str) -> str:
        return json.dumps(json.loads(text), sort_keys=True)

    normalizers = dict.fromkeys(["json_text", "record_json"], normalize_json)
    normalizers["raw_jsonld"] = lambda texts: list(map(normalize_json, texts))
    return {
        name: normalizers[name](value) if name in normalizers else value
        for name, value in row.items()
    }


def _sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)
