"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from studyloom.operators.skew import GROUP_ROWS_SETTING
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.schemas import SCHEMAS

Records = Sequence[Mapping]

# Force small tables through the large-data code paths: disable broadcasts and split groups.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    GROUP_ROWS_SETTING: "4",
}

_DEFAULTS = {
    "received_at": datetime(2023, 1, 1),
    "amended_at": datetime(2023, 6, 1),
    "is_deleted": False,
}


def build_arrow_table(name: str, records: Records) -> pa.Table:
    """Build an input table from partial records.

    Missing ids auto-increment. Other missing values use ``_DEFAULTS`` or are null.
    """
    schema = to_arrow_schema(SCHEMAS[name])
    has_id = pa.types.is_integer(schema[0].type)
    rows = []
    for row_number, record in enumerate(records, 1):
        assert set(record) <= set(schema.names), f"unknown columns in {record}"
        rows.append(
            {**_DEFAULTS, **({schema[0].name: row_number} if has_id else {}), **record}
        )
    return pa.Table.from_pylist(rows, schema)


def table(spark: SparkSession, name: str, records: Records = ()) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, records), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Records) -> str:
    """Write all input tables as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate an expression for each input: a row tuple, or a scalar for a one-column schema."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        row[0]
        for row in create_literal_table(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def assert_evaluates_to(
    spark: SparkSession, expression: Column, schema: str, cases: Mapping
) -> None:
    """Check an expression against a mapping from inputs to expected values."""
    assert (
        dict(zip(cases, evaluate(spark, expression, schema, cases), strict=True))
        == cases
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected.collect()), key=_nulls_first_key)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Map each file under the directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sum_operator_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Sum a metric over plan operators matching the name prefix. Call after ``collect``."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(operator_prefix)
            else 0
        )
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_floats_last_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _nulls_first_key(row: Iterable) -> list:
    return [(value is not None, value) for value in row]


def _floats_last_key(row: tuple) -> tuple[list, list]:
    non_float_values = (None if isinstance(value, float) else value for value in row)
    float_values = (value if isinstance(value, float) else None for value in row)
    return _nulls_first_key(non_float_values), _nulls_first_key(float_values)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8)
    return type(got) is type(wanted) and got == wanted
