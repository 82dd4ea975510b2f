"""Helpers for building inputs and comparing results."""

import io
import math
import os
import time
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiercast.sources.schemas import ORDER_LINES
from tiercast.streaming.files import MicroBatchConfig

TABLES = (
    "order_lines",
    "order_workbooks",
    "export_records",
    "score_requests",
    "past_predictions",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first and then by float columns."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table), strict=True)
    rows = [tuple(row) for row in table]
    is_float_col = [
        any(isinstance(value, float) for value in column)
        for column in zip(*rows, strict=True)
    ]
    sort_indices = sorted(range(len(is_float_col)), key=is_float_col.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that two tables match, ignoring row order. Floats use a 1e-9 tolerance; other values must be equal."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def make_order_line(
    customer: int | None = 1,
    order: int | None = 1,
    created: str | None = "2018-04-01",
    quantity: float | None = 1,
    price: float | None = 10,
    product: int | None = 1,
    market: str | None = "north",
    loaded: str = "2018-12-31",
) -> tuple:
    """Build one order line."""
    amounts = (
        None if amount is None else Decimal(str(amount)) for amount in (quantity, price)
    )
    created_at = created and datetime.fromisoformat(created)
    return (
        order,
        customer,
        created_at,
        product,
        *amounts,
        market,
        datetime.fromisoformat(loaded),
    )


def create_order_lines_df(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of order lines."""
    return spark.createDataFrame(list(lines), ORDER_LINES)


def generate_order_lines(n: int, seed: int = 0, customers: int = 60) -> list[tuple]:
    """Generate a year of dirty order lines sorted by load date, skewed so customer 0 has about a third of the rows."""
    rng = Random(seed)

    def randomly_nullify(value: object) -> object:
        return None if rng.random() < 0.04 else value

    lines = []
    for _ in range(n):
        created = datetime(2018, 1, 1) + timedelta(seconds=rng.randrange(350 * 86_400))
        loaded = created.date() + timedelta(days=rng.choice([1, 1, 1, 40]))
        customer = 0 if rng.random() < 1 / 3 else int(rng.triangular(1, customers, 1))
        market = rng.choice(
            ["Karnovel", "Karnovel", "Imbrath", "Sulvane-West ", "Sulvane-West", ""]
        )
        quantity = rng.choice([-1, 0, 0.25, 1, 1, 2, 3, 12])
        price = round(rng.lognormvariate(3, 1) - 3, 4)
        fields = (
            customer,
            rng.randrange(n // 2),
            created.isoformat(),
            quantity,
            price,
            7,
            market,
        )
        lines += [
            make_order_line(*map(randomly_nullify, fields), loaded.isoformat())
        ] * rng.choice([1] * 20 + [2])
    return sorted(lines, key=lambda row: row[-1])


def write_rows(path: Path, rows: Iterable[Sequence], schema: str = ORDER_LINES) -> str:
    """Write rows to a single Parquet file and return its path."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)


def list_data_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet files under a directory."""
    return set(directory.rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_stream_with_crash(
    spark: SparkSession,
    start_stream: Callable,
    base_dir: Path,
    batches: Sequence,
    schema: str = ORDER_LINES,
    **kwargs,
) -> str:
    """Run a streaming job with one file per micro-batch and a simulated crash, and return its output directory.

    The crash occurs after the second batch is written but before its checkpoint commit, forcing a replay on restart.
    """
    dirs = {
        "source": base_dir / "arrivals",
        "output": base_dir / "output",
        "checkpoint": base_dir / "checkpoint",
    }

    def write_and_process_batches(batch_ids: range) -> None:
        for batch_id in batch_ids:
            mtime = time.time() - 100 + batch_id
            os.utime(
                write_rows(
                    dirs["source"] / f"{batch_id}.parquet", batches[batch_id], schema
                ),
                (mtime,) * 2,
            )
        paths = {name: str(path) for name, path in dirs.items()}
        start_stream(
            spark, **paths, **kwargs, pace=MicroBatchConfig(max_files=1)
        ).awaitTermination()

    write_and_process_batches(range(2))
    for name in ("1", ".1.crc"):
        (dirs["checkpoint"] / "commits" / name).unlink()
    write_and_process_batches(range(2, len(batches)))
    return str(dirs["output"])
