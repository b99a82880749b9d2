"""Helpers for building small tables and comparing results."""

import json
import math
import re
import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.tables import SCHEMAS


def read_table_rows(data_dir, table_name: str) -> list[dict]:
    """Read the rows of a Parquet table in `data_dir` without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def add_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Append a Parquet part file to a table in `data_dir`, filling missing columns with null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Spark skips hidden files, so a running stream never reads a partially written file.
    staging_path = table_dir / f".{path.name}"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), staging_path)
    staging_path.rename(path)
    return str(data_dir)


def run_duckdb_query(data_dir, sql: str, columns: list[str]) -> list[tuple]:
    """Run a DuckDB query on the tables in `data_dir`. It must return exactly the given columns."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        result = connection.sql(sql)
        assert sorted(result.columns) == sorted(columns)
        column_indices = [result.columns.index(name) for name in columns]
        return [tuple(row[i] for i in column_indices) for row in result.fetchall()]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-10)
    return type(first) is type(second) and first == second


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two results have the same rows, ignoring order and with a float tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir, sql: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query on the same tables."""
    assert_same_rows(result_df, run_duckdb_query(data_dir, sql, result_df.columns))


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of bytes `read`, `shuffled` and `returned` by tasks, populated on exit."""
    (path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    byte_counts = Counter()
    listener_bus.waitUntilEmpty()
    with path.open("rb") as event_log:
        event_log.seek(path.stat().st_size)
        yield byte_counts
        listener_bus.waitUntilEmpty()
        for line in event_log:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and line.endswith(
                b"\n"
            ):
                if metrics := json.loads(line).get("Task Metrics"):
                    byte_counts["read"] += metrics["Input Metrics"]["Bytes Read"]
                    byte_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ]
                    byte_counts["returned"] += metrics["Result Size"]


def measure_peak_memory(func: Callable, *args) -> tuple:
    """Call `func` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def weighted_f1(pairs: Iterable[tuple[str, str]]) -> float:
    """Compute the support-weighted F1 score from (true label, predicted label) pairs."""
    pairs = [tuple(pair) for pair in pairs]
    confusion_matrix = Counter(pairs)
    support, predicted_counts = (Counter(labels) for labels in zip(*pairs, strict=True))
    return sum(
        count
        / len(pairs)
        * 2
        * confusion_matrix[label, label]
        / (count + predicted_counts[label])
        for label, count in support.items()
    )
