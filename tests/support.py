"""Test helpers for building small donor datasets and comparing results."""

import json
import math
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from bequestry.charity import Charity
from bequestry.sources.schemas import SCHEMAS, record_id

CHARITY = Charity()

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}
_REQUIRED_COLUMN_DEFAULTS = dict.fromkeys(
    ["created_at", "submitted_at", "changed_at", "loaded_at"], datetime(2024, 6, 1)
) | {"change_type": "upsert"}


def make_household(account_id: str, **overrides) -> dict:
    defaults = {"account_type": "Household", "billing_country_code": "US"}
    return {"account_id": account_id, **defaults, **overrides}


def contact(contact_id: str, account_id: str | None, **overrides) -> dict:
    defaults = {"mailing_country": "United States"}
    return {"contact_id": contact_id, "account_id": account_id, **defaults, **overrides}


def make_board_affiliation(contact_id: str | None, **overrides) -> dict:
    return {
        "contact_id": contact_id,
        "organization_id": CHARITY.organization_id,
        "record_type_id": CHARITY.board_record_type_id,
        "title": "Board Member",
        "affiliation_status": "Former",
        **overrides,
    }


def gift(account_id: str | None, day: str, amount: int = 100, **overrides) -> dict:
    """Build a donation row that is closed, created and loaded on ``day`` unless overridden."""
    timestamp = datetime.fromisoformat(day)
    return {
        "account_id": account_id,
        "gift_type": "Donation",
        "stage_name": "Closed Won",
        "amount": Decimal(amount),
        "close_date": timestamp.date(),
        "created_at": timestamp,
        "loaded_at": timestamp,
        **overrides,
    }


def planned_gift(account_id: str | None, day: str = "2024-06-01", **overrides) -> dict:
    return gift(
        account_id,
        day,
        **{"gift_type": "Planned Gift", "stage_name": "Pledged", **overrides},
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows.

    Record IDs and required columns get defaults; other missing columns are null.
    """
    id_column = record_id(table_name)
    filled_rows = [
        {
            id_column: (
                index if id_column == "update_id" else f"{table_name[:3]}{index:06d}"
            ),
            **_REQUIRED_COLUMN_DEFAULTS,
            **row,
        }
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(SCHEMAS[table_name]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        dtypes = [_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in dtypes]
        return list(zip(result.columns, dtypes)), result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal in any order, with a tolerance for floating-point values."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def collect_by_key(df: DataFrame, key: str = "account_id") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return the Spark event log entries it produces."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        return list(map(json.loads, Path(log_dir, "events").read_bytes().splitlines()))


def capture_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return the metrics for each of its tasks."""
    events = capture_spark_events(spark, action)
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the input rows in the event log for ``action``, including materialized data reads."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in capture_task_metrics(spark, action)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
