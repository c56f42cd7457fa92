"""Factor regressions updated incrementally from the stream of price records."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from factorloom.operators.regression import THREE_FACTOR_MODEL
from factorloom.session import collect_small
from factorloom.sources.store import Store
from factorloom.streaming.changes import ChangeLog
from factorloom.streaming.runner import (
    process_available_batches,
    get_log_path,
    read_log_stream,
)
from factorloom.streaming.state import stream_moment_updates

_FITS_SCHEMA = (
    "symbol string, alpha double, beta_market double, beta_smb double, beta_hml double, "
    "rsquared double, n_obs bigint"
)
_REFIT_REQUESTS_LOG = "refit_requests"


def follow_factor_fits(
    records: DataFrame, daily_factors: DataFrame, store: Store
) -> DataFrame:
    """Update ``live_fits`` with the regression of each symbol's returns on static factors.

    Each micro-batch reads state only for the symbols it contains, and appends the changed fits.
    """
    factors_df = daily_factors.selectExpr(
        "unix_date(trade_date) AS day", *THREE_FACTOR_MODEL.predictors
    )
    days, *factors = (
        column.to_numpy()
        for column in collect_small(factors_df.dropna()).sort_by("day")
    )
    requests_df = read_log_stream(store, _REFIT_REQUESTS_LOG, "symbol string")
    moments_df = stream_moment_updates(
        records, requests_df, days, np.column_stack(factors)
    )
    fits_log = _open_fits_changelog(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fits_log.append(
            THREE_FACTOR_MODEL.solve(
                THREE_FACTOR_MODEL.from_arrays(batch_df, ["symbol"])
            ),
            batch_id,
        )

    process_available_batches(moments_df, store, "live_fits", process_batch)
    return fits_log.read()


def request_refits(store: Store) -> None:
    """Queue every symbol for a refit on the next run. Required after the factors change."""
    _open_fits_changelog(store).read().select("symbol").write.parquet(
        get_log_path(store, _REFIT_REQUESTS_LOG), mode="append"
    )


def _open_fits_changelog(store: Store) -> ChangeLog:
    return ChangeLog(store, "live_fits", _FITS_SCHEMA, ["symbol"])
