"""Test WARC archive round trips through full scans and record lookups, using synthetic pages."""

import io
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard
from pyspark import TaskContext

from tariffmill.llm.seekable import SeekableReader, SeekableWriter
from tariffmill.llm.warc import WarcArchive, ArchiveLayout, resolve_revisits
from tariffmill.llm.warc_records import parse_record
from tests.llm.corpus import PAGE_SCHEMA
from tests.support import frame, in_order, rows_of

HOT = "<p>" + "popular " * 200
JUST_ENOUGH = "é" * 500
TOO_SHORT = "x" * 999
PAGES = [
    *((id, f"https://example.org/{id}", HOT) for id in range(100, 160)),
    *(
        (id, "https://example.org/twin", text)
        for id, text in enumerate([JUST_ENOUGH] * 2 + [TOO_SHORT] * 2)
    ),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "https://example.org/a b\r\nWARC-Type: ñ",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    (7, "https://example.org/long", "long page " * 300_000),
    (None, "https://example.org/no-id", HOT),
    (159, "https://example.org/159", HOT),
]


@pytest.fixture(scope="module")
def archive(large_scale, tmp_path_factory):
    """Write an archive while forcing a retry of every task: each first attempt fails after yielding all its pages."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    pages_df = (
        frame(large_scale, PAGES, PAGE_SCHEMA)
        .coalesce(2)
        .mapInArrow(fail_first_attempt, PAGE_SCHEMA)
    )
    warc_archive = WarcArchive(large_scale, str(tmp_path_factory.mktemp("web archive")))
    warc_archive.write(
        pages_df, layout=ArchiveLayout(frame_bytes=2000, bundle_bytes=1500)
    )
    return warc_archive


def test_round_trip_preserves_all_pages_and_payloads(archive):
    pages_df = archive.pages()
    assert rows_of(pages_df, "page_id", "html") == in_order(
        (id, html or "") for id, _, html in PAGES
    )
    urls = dict(rows_of(pages_df.filter("page_id BETWEEN 4 AND 6"), "page_id", "url"))
    assert urls == {
        4: "about:blank",
        5: "about:blank",
        6: "https://example.org/a%20b%0D%0AWARC-Type:%20ñ",
    }


def test_duplicate_payloads_meeting_min_size_become_revisits_of_highest_id(archive):
    def get_revisit_target(id: int | None, html: str | None) -> int | None:
        canonical_id = {HOT: 159, JUST_ENOUGH: 1}.get(html)
        return None if canonical_id == id else canonical_id

    expected = [
        (
            id,
            "revisit" if get_revisit_target(id, html) else "response",
            get_revisit_target(id, html),
            sha1((html or "").encode()).hexdigest(),
        )
        for id, _, html in PAGES
    ]
    records_df = resolve_revisits(archive.records(), [])
    assert rows_of(
        records_df, "page_id", "record_type", "refers_to", "payload_digest"
    ) == in_order(expected)


def test_index_locates_each_record_and_bundle_is_standard_zstd(archive):
    index = archive.index().collect()
    assert (
        len({entry.bundle for entry in index}) > 4
        and max(entry.frame for entry in index) > 0
    )
    for entry in index:
        compressed = Path(archive.path, "bundles", entry.bundle).read_bytes()
        reader = SeekableReader(io.BytesIO(compressed))
        assert (
            parse_record(reader.frame(entry.frame), entry.offset)[0].record_id
            == entry.record_id
        )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(
        map(reader.frame, range(len(reader)))
    ) and decompressed.startswith(b"WARC/1.1\r\n")


def test_fetches_record_by_id(archive):
    record_ids_df = archive.index().filter("page_id = 3").select("record_id")
    assert rows_of(archive.records(record_ids_df), "page_id", "payload") == [
        (3, TOO_SHORT.encode())
    ]


def test_corruption_is_detected_and_other_frames_remain_readable():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer)
    assert [
        writer.add_frame(content) for content in (b"the first frame", b"the second")
    ] == [0, 1]
    writer.finish()
    # Simulate corruption in the first frame.
    reader = SeekableReader(io.BytesIO(buffer.getvalue().replace(b"first", b"worst")))
    assert reader.frame(1) == b"the second"
    with pytest.raises(ValueError, match="frame 0 is damaged"):
        reader.frame(0)
    for truncated in (buffer.getvalue()[:-1], b""):
        with pytest.raises(ValueError, match="does not end in a seek table"):
            SeekableReader(io.BytesIO(truncated))
