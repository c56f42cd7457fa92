"""Test WARC round trips and adversarial or corrupt archives. All pages and URLs are synthetic."""

import gzip
from hashlib import sha1
from itertools import accumulate

import pytest

from factorloom.llm.warc import (
    DAMAGED,
    CorruptArchiveError,
    build_page_index,
    read_warc,
    write_warc,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import documents, sort_rows, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block: bytes, length: int | None = None) -> bytes:
    length = len(block) if length is None else length
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % length
    return header + block + b"\r\n\r\n"


def make_nested_record_blocks() -> list[bytes]:
    """Return content blocks with embedded WARC records that could be mistaken for real ones.

    Cases include consecutive valid records, a record that ends where its enclosing record does,
    and one whose declared length extends past it.
    """
    return [
        b"plain",
        make_warc_record(b"first") + make_warc_record(b"second") * 3,
        make_warc_record(b"shares the end of its host")[:-4],
        make_warc_record(b"", length=10**17),
        b"",
        gzip.compress(make_warc_record(b"zipped")) + bytes(range(256)),
        b"WARC/1.1\r\n" * 20,
    ]


@pytest.mark.parametrize("joins", ["spark", "nothing_is_small"])
def test_pages_round_trip_and_large_duplicates_become_revisit_records(
    spark, tmp_path, request, joins
):
    request.getfixturevalue(joins)
    large_html, small_html = "é" * 500, "x" * 999
    html_with_records = "<pre>" + make_warc_record(b"quoted").decode() * 2
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        html_with_records,
        generate_text(1, 50_000),
    ]
    pages = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    pages += [
        pages[0],
        pages[2],
        (None, None, large_html),
        (20, "http://a.test/\r\nX: y", "\x00"),
    ]
    archive_dir = str(tmp_path / "with space")
    write_warc(documents(spark, pages, PAGES_SCHEMA), archive_dir)
    records_df = read_warc(spark, archive_dir, split_bytes=100_000)
    index_df = build_page_index(records_df)

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 2)
            if html == large_html and page_id != 2
            else ("response", None)
        )
        return page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference

    assert collect_tuples(index_df.drop("url")) == sort_rows(
        make_expected_row(*page) for page in pages
    )
    urls = dict(collect_tuples(index_df, "page_id", "url"))
    assert (urls[None], urls[20]) == ("about:blank", "http://a.test/%0D%0AX:%20y")
    assert (
        collect_tuples(records_df.filter("record_type != 'response'"), "payload")
        == [(b"",)] * 4
    )


@pytest.mark.parametrize("split_bytes", [61, 400, 10**6])
def test_magic_bytes_in_payload_do_not_start_a_record(spark, tmp_path, split_bytes):
    blocks, expected = make_nested_record_blocks(), []
    for name, encode in {
        "a.warc": bytes,
        "b.warc.gz": lambda raw: gzip.compress(raw, 0),
    }.items():
        encoded_records = [encode(make_warc_record(block)) for block in blocks]
        (tmp_path / name).write_bytes(b"".join(encoded_records))
        expected += zip(accumulate(map(len, encoded_records), initial=0), blocks)
    records_df = read_warc(spark, str(tmp_path), split_bytes)
    assert [
        row[1:] for row in collect_tuples(records_df, "path", "offset", "payload")
    ] == expected


def test_corrupt_records_are_reported_at_their_offset(spark, tmp_path):
    # Deliberately corrupted files.
    valid_record = make_warc_record(b"good")
    (tmp_path / "a-cut.warc").write_bytes(
        valid_record + make_warc_record(b"cut off")[:-6]
    )
    (tmp_path / "b-junk-first.warc").write_bytes(b"junk" + valid_record)
    (tmp_path / "c-empty.warc").write_bytes(b"")
    (tmp_path / "d-one-member.warc.gz").write_bytes(
        gzip.compress(valid_record + valid_record + b"junk")
    )
    records = collect_tuples(
        read_warc(spark, str(tmp_path), 50), "path", "offset", "record_type"
    )
    assert [(path.rsplit("/", 1)[1][0], *rest) for path, *rest in records] == [
        ("a", 0, "resource"),
        ("a", len(valid_record), DAMAGED),
        ("b", 0, DAMAGED),
        ("d", 0, DAMAGED),
        ("d", 0, "resource"),
        ("d", 0, "resource"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(documents(spark, [], PAGES_SCHEMA), str(tmp_path / "empty"))
    assert build_page_index(read_warc(spark, str(tmp_path / "empty"))).isEmpty()


def test_reads_subdirectories_and_indexing_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "crawl" / "part").mkdir(parents=True)
    (tmp_path / "top.warc").write_bytes(make_warc_record(b"top"))
    (tmp_path / "crawl" / "part" / "deep.warc").write_bytes(
        make_warc_record(b"deep") + b"junk"
    )
    records_df = read_warc(spark, str(tmp_path))
    assert collect_tuples(records_df, "payload") == [(None,), (b"deep",), (b"top",)]
    with pytest.raises(
        CorruptArchiveError, match=f"deep.warc at byte {len(make_warc_record(b'deep'))}"
    ):
        build_page_index(records_df)
