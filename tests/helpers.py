"""Builders for test DataFrames and landing folders. Tickers, prices and responses are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, time, timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from time import sleep

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom import Landing
from factorloom.sources.schemas import LANDING_SCHEMAS

NAN, INF = float("nan"), float("inf")
PRICE_LOG_SCHEMA = LANDING_SCHEMAS["stock_prices"]
RESPONSE_SCHEMA = LANDING_SCHEMAS["price_payloads"]
SAMPLE_SCHEMA = (
    "kind string, symbol string, position int, trade_date date, ret double, "
    "mkt_rf double, smb double, hml double"
)

_request_ids = count(1)


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 1 March 2021."""
    return date(2021, 3, 1) + timedelta(days=int(offset))


def timestamp_at_minute(minute: float) -> datetime:
    return datetime(2021, 3, 1, tzinfo=UTC) + timedelta(minutes=float(minute))


def table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(schema, rows))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    records = df.select(*columns or df.columns).toArrow().to_pylist()
    rows = [tuple(record.values()) for record in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_sample_df(
    spark: SparkSession, returns: np.ndarray, factors: np.ndarray
) -> DataFrame:
    """Build a regression sample with one stock (S000, S001, ...) per row of `returns`."""
    rows = [
        (
            "stock",
            f"S{stock_index:03d}",
            position,
            day(position),
            ret,
            *factors[position],
        )
        for stock_index, series in enumerate(returns)
        for position, ret in enumerate(series)
    ]
    return make_df(spark, SAMPLE_SCHEMA, rows)


def fit_least_squares(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the OLS coefficients: the intercept followed by the slopes."""
    return np.linalg.lstsq(add_intercept(x), y, rcond=None)[0]


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def make_fundamentals_payload(
    symbol: str, cap: object = 100, book: object = 2, shares: object = 10
) -> str:
    fundamentals = {
        "marketCap": cap,
        "bookValuePerShare": book,
        "sharesOutstanding": shares,
    }
    return json.dumps({symbol: {"fundamental": fundamentals}})


def make_candles_payload(closes: Mapping[int, float]) -> str:
    """Build a price payload with one candle per day offset, timestamped at noon in New York."""
    candles = [
        {
            "close": close,
            "datetime": int(datetime.combine(day(n), time(17), UTC).timestamp() * 1e3),
        }
        for n, close in closes.items()
    ]
    return json.dumps({"candles": candles, "empty": False})


def response(run_id: int, symbol: str, payload: str | None, minute: float = 0) -> tuple:
    """Build a landing table response row with a monotonically increasing request ID."""
    return (next(_request_ids), run_id, symbol, timestamp_at_minute(minute), payload)


class LandingFolder:
    """A landing folder that tests can populate incrementally, one file at a time."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.path = path
        self.landing = Landing(spark, str(path))
        for table_name in LANDING_SCHEMAS:
            (path / f"{table_name}.parquet").mkdir(parents=True)

    def land(
        self, table_name: str, rows: Iterable[Sequence], file_name: str | None = None
    ) -> None:
        file_path = (
            self.path
            / f"{table_name}.parquet"
            / f"{file_name or uuid.uuid4().hex}.parquet"
        )
        pq.write_table(table(LANDING_SCHEMAS[table_name], rows), file_path)

    def set_runs(
        self, finished: Iterable[int] = (), stopped: Iterable[int] = ()
    ) -> None:
        end_times = {
            **dict.fromkeys(finished, timestamp_at_minute(1)),
            **dict.fromkeys(stopped),
        }
        self.land(
            "refresh_runs",
            [
                (run_id, timestamp_at_minute(0), end)
                for run_id, end in end_times.items()
            ],
            "runs",
        )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by `action`."""

    def next_job_id() -> int:
        context = spark.sparkContext
        job_group = uuid.uuid4().hex
        context.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        while not (job_ids := context.statusTracker().getJobIdsForGroup(job_group)):
            sleep(0.01)
        return job_ids[0]

    start_job_id = next_job_id()
    action()
    return next_job_id() - start_job_id - 1


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the columns and filters of every scan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        n
        for (n,) in collect_tuples(df.groupBy(F.spark_partition_id()).count(), "count")
    ]


def get_peak_execution_memory(spark: SparkSession, job_group: str) -> int:
    """Return the peak bytes used by sorts, joins and aggregations in any stage of a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        context.statusStore().lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    return max(stage.peakExecutionMemory() for stage in stages)
