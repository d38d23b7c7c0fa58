"""Test helpers for building expected results and comparing them with actual output."""

import csv
import io
import json
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from photolocus.sources.tables import SCHEMAS


def run_concurrently(func: Callable, cases: Iterable) -> dict[Any, Future]:
    """Run ``func`` on each case in a thread pool, since small Spark jobs spend most of their time waiting.

    Return one future per case, so an exception only affects the case that raised it.
    """
    with ThreadPoolExecutor(8) as pool:
        return {case: pool.submit(func, case) for case in cases}


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_duckdb_query(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query on the tables in ``data_dir``. ``extra_tables`` override stored tables of the same name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS.keys() - extra_tables.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns first so floating-point error cannot reorder them."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is None, value)
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        floats = [
            value for value, is_float in zip(row, float_mask, strict=True) if is_float
        ]
        return exact_keys, [
            (
                (2, 0)
                if value is None
                else (1, 0) if value != value else (0, round(value, 7))
            )
            for value in floats
        ]

    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def _approx_if_float(value):
    if isinstance(value, list):
        return list(map(_approx_if_float, value))
    return (
        pytest.approx(value, rel=1e-9, abs=2e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        if actual_row != expected_row:
            assert list(actual_row) == list(
                map(_approx_if_float, expected_row)
            ), f"{actual_row} instead of {expected_row}"


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files under ``output_dir``, recursively."""
    return [
        line
        for part in sorted(output_dir.rglob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def read_output_records(output_dir: Path, delimiter: str = ",") -> list[dict[str, str]]:
    """Read the records of all CSV part files under ``output_dir``, recursively and without Spark."""
    records = []
    for part in sorted(output_dir.rglob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, delimiter=delimiter)
    return records


def columns(table: pa.Table, *names: str) -> np.ndarray:
    """Stack the named numeric columns into a 2D array."""
    return np.column_stack([table[name].to_numpy() for name in names])


def haversine_matrix(
    a: np.ndarray, b: np.ndarray, radius: float = 6371.0088
) -> np.ndarray:
    """Return pairwise haversine distances in km between the (latitude, longitude) rows of ``a`` and ``b``."""
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a.T)[:, :, None], np.radians(b.T)
    haversine = (
        np.sin((lat_a - lat_b) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * radius * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def nearest_by_brute_force(distances: np.ndarray, k: int, id_col: str) -> pa.Table:
    """Return the ``k`` nearest neighbours for each row of a distance matrix, excluding infinite distances."""
    rounded = distances.round(9)
    rows = [
        (query, rank + 1, neighbour, rounded[query, neighbour])
        for query in range(len(rounded))
        for rank, neighbour in enumerate(np.argsort(rounded[query], kind="stable")[:k])
        if np.isfinite(rounded[query, neighbour])
    ]
    schema = pa.schema(
        {
            id_col: pa.int64(),
            "rank_no": pa.int32(),
            "neighbour_id": pa.int64(),
            "distance": pa.float64(),
        }
    )
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], Any], log_dir: Path
) -> int:
    """Return the shuffle bytes written by ``action``, using an event log in ``log_dir``, which must not exist yet."""
    log_dir.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as lines:
        task_metrics = [
            json.loads(line)["Task Metrics"]
            for line in lines
            if '"Task Metrics"' in line
        ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Make tasks for even-numbered partitions fail once after their last row. Retries reverse each batch's rows."""

    def fail_first_attempt(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        task = TaskContext.get()
        for batch in batches:
            yield batch[::-1] if task.attemptNumber() else batch
        if task.partitionId() % 2 == task.attemptNumber() == 0:
            raise InterruptedError("the executor is lost")

    return df.mapInArrow(fail_first_attempt, df.schema)
