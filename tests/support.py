"""Helpers for building small inputs and comparing results."""

import math
import pickle
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hexcast.sources.files import Journal
from hexcast.sources.schemas import TABLE_SCHEMAS, get_declared_schema, create_local_df

DEFAULT_RECEIVED_AT = datetime(2025, 3, 10, 12, tzinfo=UTC)

# Spark settings that force small tables through the code paths used for large inputs.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.hexcast.join.rows_per_salt": "25",
    "spark.hexcast.search.broadcast_bytes": "0",
    "spark.hexcast.search.block_towers": "5",
    "spark.hexcast.search.block_points": "100",
}


def raw_reading(
    signal_id,
    lat,
    lon,
    time=DEFAULT_RECEIVED_AT,
    rsrp=-90,
    wifi=None,
    network="LTE",
    received=DEFAULT_RECEIVED_AT,
):
    """Build a `signal_points` row, converting non-null measurement values to strings."""
    raw_values = [
        None if value is None else str(value) for value in (lat, lon, time, rsrp, wifi)
    ]
    return (
        signal_id,
        received,
        *raw_values,
        network and f"NETWORK_TYPE_{network}",
        "MOBILE",
        "LTE",
        "IN_SERVICE",
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over a `value` column built from `values`, returning results in input order."""
    df = create_local_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(1)
    return [
        row[1]
        for row in to_sorted_tuples(df.select("place", expression.alias("result")))
    ]


def write_table(
    directory: Path,
    name: str,
    rows: Iterable[Sequence] | pa.Table,
    part: str | None = None,
) -> None:
    """Write rows with the declared schema of `name`, as a single Parquet file or a part file in the table directory."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(get_declared_schema(name))
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    path = directory / f"{name}.parquet" / (f"{part}.parquet" if part else "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path)


def read_table(directory: Path, name: str) -> pa.Table:
    """Read a plain Parquet table from a directory."""
    return pq.read_table(directory / f"{name}.parquet")


def copy_tables(
    source: Path, target: Path, leave_out: Sequence[str] = (), **overrides
) -> Path:
    """Copy a namespace, replacing the rows of the tables named in `overrides`."""
    for name in TABLE_SCHEMAS:
        if name not in leave_out and (source / f"{name}.parquet").exists():
            write_table(
                target,
                name,
                overrides[name] if name in overrides else read_table(source, name),
            )
    return target


def split_randomly(table: pa.Table, num_parts: int) -> list[pa.Table]:
    """Shuffle the rows with a fixed seed and split them into `num_parts` tables."""
    indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
    return [table.take(indices[part::num_parts]) for part in range(num_parts)]


def run_sql(sql: str, directory: Path) -> pa.Table:
    """Run a DuckDB query against the tables in a directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = directory / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, converting timestamps to naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(map(_to_naive_utc, column.to_pylist()) for column in table.columns)),
        key=_sort_key,
    )


def _strictly_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_strictly_equal, one, other))
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a tolerance."""
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
        expected = to_sorted_tuples(expected)
    actual_rows, expected = to_sorted_tuples(actual), sorted(expected, key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected) if not _strictly_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual_rows) == len(
        expected
    ), f"got {len(actual_rows)} rows, expected {len(expected)}"


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Stands for a job that was killed."""


@contextmanager
def stopped_before_commit(journal_path: str, after: int = 0) -> Iterator[None]:
    """Allow `after` commits to a table or journal, then inject a failure and assert that it aborts the block.

    The failure occurs after the data is written but before it is committed, which is the worst case for recovery.
    """
    original_add, num_commits = Journal.add, 0

    def add_or_fail(journal: Journal, *args) -> None:
        nonlocal num_commits
        num_commits += journal_path in journal.path and not journal.path.endswith(
            "_attempts"
        )
        if num_commits > after:
            raise SimulatedJobFailure(SimulatedJobFailure.__doc__)
        original_add(journal, *args)

    Journal.add = add_or_fail
    try:
        yield
    except Exception as error:
        if SimulatedJobFailure.__doc__ not in str(error):
            raise
    else:
        raise AssertionError("the job was not stopped")
    finally:
        Journal.add = original_add


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def collected_bytes() -> Iterator[list[int]]:
    """Record the pickled size of each RDD result collected to the driver within the block."""
    original_collect, sizes = RDD.collect, []

    def collect_and_record_size(rdd: RDD) -> list:
        results = original_collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RDD, "collect", collect_and_record_size)
        yield sizes
