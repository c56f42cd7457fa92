"""Write web pages to WARC archives and read archives of any size in parallel.

A task starting mid-file cannot distinguish a real record from one embedded in a page's payload.
Each task therefore first emits every candidate record with its successor's offset. Pointer jumping
then finds the candidates reachable from the start of the file, and only those are read as records.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.chains import Chains
from factorloom.llm.frames import null_to_empty, settle
from factorloom.llm.warc_format import BLANK_LINE, WarcReader, Record, split_http_block
from factorloom.operators.joins import LookupTable
from factorloom.session import write_with_metrics

DAMAGED = "damaged"
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4 * 2**20

_CANDIDATES_SCHEMA = "path string, offset long, successor long, exit long"
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's record chain is broken, making later pages unreadable."""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new `output_dir`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is
    written as a response and the others as revisit records that refer to it. Each task writes one
    uncompressed archive through Spark's file committer, so retries leave no partial output.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace in URLs
    that would break a header is percent-encoded. A null ID is omitted from the headers and sorts
    lowest. Duplicate rows produce duplicate records, and long pages are not segmented. Other
    columns are ignored, and empty input produces an empty archive.
    """
    payload = null_to_empty("html")
    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    captures = pages.select(
        F.struct("page_id", url.alias("url")).alias("page"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    originals = LookupTable.of(
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    records = originals.attach_to(captures, ["digest"], "page", "left")
    record = _format_record(captured_at or datetime.now(UTC))
    records.select(record).write.text(
        output_dir, compression="none", lineSep=BLANK_LINE.decode()
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 32 * 2**20
) -> DataFrame:
    """Recursively read all records under `path`, with one task per `split_bytes` of each file.

    Returns ``path``, ``offset``, ``record_type``, ``headers`` (keyed by lowercase name),
    ``http_head`` and ``payload``. Files may be uncompressed or, if named ``*.gz``, gzipped per
    record, on any file system that PyArrow supports. If a file's record chain is broken, a row of
    type `DAMAGED` marks the offset; the rest of the file cannot be verified and is skipped. Empty
    files produce no rows.
    """
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files = settle(
        listing.selectExpr("_metadata.file_path AS path", "length").where("length > 0")
    )
    splits = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    ).withColumn("end", F.col("start") + split_bytes)
    n_tasks = max(splits.count(), 1)
    candidates = settle(
        splits.repartition(n_tasks).mapInArrow(_find_candidates, _CANDIDATES_SCHEMA)
    )
    record_ranges = _resolve_record_ranges(files, candidates).repartition(n_tasks)
    return record_ranges.mapInArrow(
        _read_record_ranges, from_arrow_schema(_RECORDS_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index response and revisit records with the size and SHA-1 of their full payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (a
    revisit's original page) and ``url``. Size and digest are null if a revisit's response is
    missing. Raises `CorruptArchiveError` on `DAMAGED` rows; filter them out to index the rest.
    """
    index, metrics = write_with_metrics(
        records.where(
            F.col("record_type").isin("response", "revisit", DAMAGED)
        ).selectExpr(
            f"if(record_type = '{DAMAGED}', path || ' at byte ' || offset, NULL) AS damage",
            f"try_cast(headers['{PAGE_ID_FIELD.lower()}'] AS long) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "record_type",
            "headers['warc-target-uri'] AS url",
            "headers['warc-record-id'] AS record_id",
            "headers['warc-refers-to'] AS response_id",
        ),
        settle,
        n_places="count(damage)",
        first="min(damage)",
    )
    if metrics["n_places"]:
        raise CorruptArchiveError(
            "{n_places} damaged archives, first {first}".format(**metrics)
        )
    responses = index.where("record_type = 'response'")
    revisits = index.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    referenced = responses.selectExpr(
        "record_id AS response_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    ).join(revisits.select("response_id").distinct(), "response_id", "left_semi")
    resolved = LookupTable.of(referenced.dropDuplicates(["response_id"])).attach_to(
        revisits, ["response_id"], "record_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _format_record(captured_at: datetime) -> Column:
    """Serialize a record without its terminating blank line, omitting null header fields."""
    page, original = F.col("page"), F.col("original")
    is_revisit = original.isNotNull() & (original != page)
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    block = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), block)


def _record_id(page: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    name_hash = F.md5(
        F.concat_ws(" ", "digest", page["url"], page["page_id"].cast("string"))
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with closing(WarcReader(split["path"])) as reader:
            candidates = list(reader.candidates(split["start"], split["end"]))
        if candidates:
            offsets, successors = np.array(candidates, np.int64).T
            yield pa.record_batch(
                {
                    "path": pa.repeat(split["path"], len(candidates)),
                    "offset": offsets,
                    "successor": successors,
                    "exit": _compute_exit_offsets(offsets, successors),
                }
            )


def _compute_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Find where each chain leaves the split's candidates by local, shuffle-free pointer jumping."""
    next_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _resolve_record_ranges(files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the valid chain's entry ``offset`` and ``exit`` per split; a null exit is a break."""
    starts = files.selectExpr(
        "struct(path, 0L AS offset) AS node", "length AS file_bytes"
    )
    edges = candidates.selectExpr(
        "struct(path, offset) AS node",
        "struct(path, exit AS offset) AS target",
        "0 AS weight",
    )
    entry_nodes = starts.select("node").union(edges.select("target")).distinct()
    chains = Chains.of(edges.join(entry_nodes, "node", "left_semi"))
    return (
        chains.walk(starts)
        .where("node.offset < file_bytes")
        .join(chains.jumps[0] if chains.jumps else edges, "node", "left")
        .selectExpr("node.path", "node.offset", "target.offset AS exit")
    )


def _read_record_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record_range in (row for batch in batches for row in batch.to_pylist()):
        for offset, record in _iter_range_records(**record_range):
            row = {
                "path": record_range["path"],
                "offset": offset,
                "record_type": DAMAGED,
            }
            if record:
                headers, block = record
                row["http_head"], row["payload"] = split_http_block(headers, block)
                row |= {"record_type": headers.get("warc-type"), "headers": headers}
                n_bytes += len(block) + sum(map(len, headers.values()))
            rows.append(row)
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _iter_range_records(
    path: str, offset: int, exit: int | None
) -> Iterator[tuple[int, Record | None]]:
    if exit is None:
        yield offset, None
    else:
        with closing(WarcReader(path)) as reader:
            yield from reader.records(offset, exit)
