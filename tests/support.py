"""Helpers for writing small input tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 4 January 2021."""
    return date(2021, 1, 4) + timedelta(days=offset)


def make_timestamp(minutes: float) -> datetime:
    return datetime(2021, 4, 1) + timedelta(minutes=minutes)


def bar(
    symbol: str, day_offset: int, close: float | None, volume: int | None = 100
) -> tuple:
    """Build an OHLCV row for the price table, with all four prices set to `close`."""
    return (symbol, day(day_offset), close, close, close, close, volume)


def history(symbol: str, closes: Iterable[float | None], start: int = 0) -> list[tuple]:
    return [bar(symbol, start + offset, close) for offset, close in enumerate(closes)]


def make_price_body(closes: dict[int, float]) -> str:
    """Build the JSON body of a price file from a mapping of day offsets to closing prices."""
    price_fields = ("1. open", "2. high", "3. low", "4. close")
    series = {
        str(day(n)): {**dict.fromkeys(price_fields, str(close)), "5. volume": "100"}
        for n, close in closes.items()
    }
    return json.dumps({"Time Series (Daily)": series})


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = enumerate(column.split() for column in schema.split(", "))
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
            for i, (name, dtype) in fields
        }
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows in a deterministic order, sorting by float columns last so rounding errors do not affect it."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = list(
        zip(*(column.to_pylist() for column in result.columns))
        if isinstance(result, pa.Table)
        else result
    )
    has_floats = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(has_floats)), key=has_floats.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring order, with a float tolerance of 1e-9."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual, expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
