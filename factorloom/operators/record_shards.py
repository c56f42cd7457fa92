"""Price records brought together by symbol, without sorting or shuffling them one by one.

A log in order of time has few records of any one symbol in each task, so they are packed by
*shard*, a hash of the symbol. Tasks reduce a bounded number of records at a time and send one
parcel to each shard. A parcel holds a symbol's records side by side in order of their days, and
names the symbol and its sector once for each such *run*.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module with each task, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS_AT_ONCE = 2**19

# Small parcels compress badly, so with many shards a task takes a few of those loads together.
SHARDS_PER_BATCH = 64
MAX_BATCH_MULTIPLIER = 4

_LABEL_COLUMNS = ("symbol", "sector")
_NULL_DAY = np.iinfo(np.int32).min
_TIMESTAMP_LIMITS = np.iinfo(np.int64)


def build_shard_payloads(
    usable: DataFrame, n_shards: int, with_sector: bool = False
) -> DataFrame:
    """Rows of ``shard`` and ``parcel``, with every usable record that may set a close or sector.

    A symbol's shard is also its bucket in a table of `n_shards` buckets.
    """
    plain = usable.selectExpr(
        f"int(pmod(hash(symbol), {n_shards})) AS shard",
        "symbol",
        "unix_date(trade_date) AS day",
        "unix_micros(recorded_at) AS recorded",
        "double(close_price) AS price",
        *(["sector"] if with_sector else []),
    )
    n_loads = min(math.ceil(n_shards / SHARDS_PER_BATCH), MAX_BATCH_MULTIPLIER)
    return plain.mapInArrow(partial(_pack_shards, n_loads), "shard int, parcel binary")


def build_partial_histories(closes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long rows as unordered ``dates`` and ``values``, in one row per key and bounded batch."""
    plain = closes.select(*keys, "trade_date", "close_price")
    kinds = dict(plain.dtypes)
    columns = [f"{key} {kinds[key]}" for key in keys]
    arrays = [
        f"dates array<{kinds['trade_date']}>",
        f"values array<{kinds['close_price']}>",
    ]
    return plain.mapInArrow(partial(_pieces, keys), ", ".join(columns + arrays))


def deserialize_payloads(
    parcels: pa.Array | pa.ChunkedArray,
) -> Iterator[pa.RecordBatch]:
    """The records in some parcels."""
    for parcel in parcels:
        (row,) = pa.ipc.open_stream(pa.input_stream(parcel.as_buffer(), "zstd"))
        columns = {name: row[name].flatten() for name in row.column_names}
        lengths = columns.pop("n_records").to_numpy()
        runs = np.repeat(np.arange(len(lengths)), lengths)
        labels = {
            name: columns[name].take(runs) for name in _LABEL_COLUMNS if name in columns
        }
        yield pa.record_batch(columns | labels)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_loads: int = 1
) -> Iterator[pa.RecordBatch]:
    """The same records in batches of about `n_loads` times `RECORDS_AT_ONCE`."""
    waiting, n_records = [], 0
    for batch in batches:
        waiting.append(batch)
        n_records += len(batch)
        if n_records >= n_loads * RECORDS_AT_ONCE:
            yield pa.concat_batches(waiting)
            waiting, n_records = [], 0
    if n_records:
        yield pa.concat_batches(waiting)


def closing_row_indices(records: pa.RecordBatch, owners: np.ndarray) -> np.ndarray:
    """Where the latest and then highest record of each owner and day is, in their order."""
    days = records["day"].fill_null(_NULL_DAY).to_numpy()
    recorded = records["recorded"].fill_null(_TIMESTAMP_LIMITS.min).to_numpy()
    return _argmax_by_group(
        (owners.astype(np.int64) << 32) + days, recorded, records["price"].to_numpy()
    )


def dictionary_encode(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct texts, null among them, and each row's place in that list."""
    encoded = texts.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def shard_histories(parcels: pa.Table) -> pa.Table:
    """A history for each symbol of one shard, with its ``sector`` if the records have one."""
    records = pa.concat_batches(list(deserialize_payloads(parcels["parcel"])))
    symbols, owners = dictionary_encode(records["symbol"])
    rows = closing_row_indices(records, owners)
    rows = rows[records["day"].is_valid().to_numpy(zero_copy_only=False)[rows]]
    bounds = np.searchsorted(owners[rows], np.arange(len(symbols) + 1)).astype(np.int32)
    histories = {
        "symbol": symbols,
        "dates": pa.ListArray.from_arrays(
            bounds, records["day"].take(rows).cast(pa.date32())
        ),
        "values": pa.ListArray.from_arrays(bounds, records["price"].take(rows)),
    }
    if "sector" in records.column_names:
        histories["sector"] = records["sector"].take(
            _latest_row_indices(records, owners)
        )
    return pa.table(histories)


def _pack_shards(
    n_loads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in coalesce_batches(batches, n_loads):
        _, owners = dictionary_encode(records["symbol"])
        rows = closing_row_indices(records, owners)
        shards = records["shard"].to_numpy()
        if "sector" in records.column_names:
            listings = _latest_row_indices(records, owners)
            rows = np.r_[rows, np.setdiff1d(listings, rows, assume_unique=True)]
        rows = rows[np.argsort(shards[rows], kind="stable")]
        starts = _run_start_indices(shards[rows])
        contents = _run_length_encode(records, rows, starts)
        parcels = [
            _serialize_batch(contents.slice(number, 1)) for number in range(len(starts))
        ]
        yield pa.record_batch({"shard": shards[rows[starts]], "parcel": parcels})


def _run_length_encode(
    records: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    """A row of lists for each shard that `starts` among the `rows`, with a label for each run."""
    labels = [name for name in _LABEL_COLUMNS if name in records.column_names]
    runs = np.unique(
        np.concatenate(
            [
                _run_start_indices(dictionary_encode(records[name])[1][rows])
                for name in labels
            ]
        )
    )
    lengths = np.diff(runs, append=len(rows)).astype(np.int32)
    bounds = np.r_[starts, len(rows)].astype(np.int32)
    by_record = partial(pa.ListArray.from_arrays, bounds)
    by_run = partial(
        pa.ListArray.from_arrays, np.searchsorted(runs, bounds).astype(np.int32)
    )
    return pa.record_batch(
        {
            **{name: by_run(records[name].take(rows[runs])) for name in labels},
            "n_records": by_run(lengths),
            **{
                name: by_record(records[name].take(rows))
                for name in ("day", "recorded", "price")
            },
        }
    )


def _pieces(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in coalesce_batches(batches):
        owners = np.stack([dictionary_encode(records[key])[1] for key in keys])
        rows = np.lexsort(owners)
        starts = np.unique(
            np.concatenate([_run_start_indices(codes) for codes in owners[:, rows]])
        )
        bounds = np.r_[starts, len(rows)].astype(np.int32)
        yield pa.record_batch(
            {
                **{key: records[key].take(rows[starts]) for key in keys},
                "dates": pa.ListArray.from_arrays(
                    bounds, records["trade_date"].take(rows)
                ),
                "values": pa.ListArray.from_arrays(
                    bounds, records["close_price"].take(rows)
                ),
            }
        )


def _serialize_batch(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with (
        pa.CompressedOutputStream(sink, "zstd") as compressed,
        pa.ipc.new_stream(compressed, records.schema) as writer,
    ):
        writer.write_batch(records)
    return sink.getvalue().to_pybytes()


def _latest_row_indices(records: pa.RecordBatch, owners: np.ndarray) -> np.ndarray:
    """Where each owner's latest record is. Ties go to the least sector, and nulls come first."""
    sectors, places = dictionary_encode(records["sector"])
    ranks = pc.rank(sectors).to_numpy().astype(np.int64)
    ranks[sectors.is_null().to_numpy(zero_copy_only=False)] = 0
    return _argmax_by_group(
        owners,
        records["recorded"].fill_null(_TIMESTAMP_LIMITS.max).to_numpy(),
        -ranks[places],
    )


def _argmax_by_group(groups: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """For each group in ascending order, a row that is greatest by the `order` columns."""
    rows = np.argsort(groups)
    for column in order:
        starts = _run_start_indices(groups[rows])
        values = column[rows]
        best = np.maximum.reduceat(values, starts)
        rows = rows[values == np.repeat(best, np.diff(starts, append=len(rows)))]
    return rows[_run_start_indices(groups[rows])]


def _run_start_indices(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
