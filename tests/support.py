"""Helpers for building small inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta, timezone
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import TABLE_SCHEMAS

SECONDS_PER_DAY = 86_400
JAN_2_OPEN_TIMESTAMP = 1_704_205_800
API_UP_BODY = '{"finance":{"result":null}}'
API_DOWN_BODY = '{"finance":{"result":[]}}'


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 2025-03-01 00:00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def document(symbol, closes, first=JAN_2_OPEN_TIMESTAMP) -> dict:
    """Build a price document of consecutive daily bars, with open, high and low equal to the close."""
    quote = {field: list(closes) for field in ("close", "high", "low", "open")}
    return {
        "meta": {"symbol": symbol},
        "timestamp": [first + SECONDS_PER_DAY * day for day in range(len(closes))],
        "indicators": {"quote": [{**quote, "volume": [100] * len(closes)}]},
    }


def make_chart_response(*results) -> str:
    return json.dumps({"chart": {"result": list(results), "error": None}})


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from rows. `schema` is either a table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables) -> str:
    """Write every table to `folder` as Parquet and return its path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def get_job_sql(job) -> str | None:
    """Return the job's SQL statement from its companion `_sql` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    return pa.table(connection.sql(sql))


def collect_sorted_rows(result, *columns) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (tuple, list)):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float) and math.isnan(value):
        return (3, 0)
    return (0, 0) if value is None else (1, value)


def are_close(left, right, tolerance: float = 1e-9) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1_000
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            are_close(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            are_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if not (
            pa.types.is_nested(actual_field.type)
            or pa.types.is_timestamp(actual_field.type)
        ):
            assert actual_field.type == expected_field.type, actual_field.name
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    differences = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if pair[0] != pair[1] and not are_close(*pair, tolerance)
    ]
    assert not differences, f"{len(differences)} rows differ, first {differences[0]}"
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def inject_before_next_call(monkeypatch, target, method_name: str, action) -> None:
    """Run `action` once, just before the next call to a method, to simulate a concurrent writer or a failure."""
    original = getattr(target, method_name)

    def wrapper(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        action()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)
