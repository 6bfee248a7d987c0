"""Web archives stored as seekable Zstandard bundles.

Each task writes its pages as WARC records in independent frames of a few hundred kilobytes, and ends each bundle with
a seek table. An archive is a directory containing the ``bundles`` and a Parquet ``index`` that maps each record id
to its bundle, frame and offset within that frame. Fetching a record therefore reads only one frame.

A bundle is part of the archive only once the index references it, and Spark commits the index output of only one
attempt per task, so orphaned files from a lost executor are never read. The directory must be accessible to Arrow's
file systems from every executor, for example on HDFS, S3, GCS or a shared mount.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from tariffmill.llm.groups import (
    aggregate_salted_groups,
    member_salt,
    get_shuffle_partitions,
)
from tariffmill.llm.seekable import SeekableReader, SeekableWriter
from tariffmill.llm.warc_records import format_record, parse_record
from tariffmill.operators.lookups import materialize_lookup
from tariffmill.storage.folder import Folder

_FRAMES_PER_READ = 4
_ROWS_PER_BATCH = 256

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Rollover thresholds: ``frame_bytes`` of uncompressed records per frame, ``bundle_bytes`` compressed per bundle."""

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**30
    level: int = 3


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive stored in the directory ``path``."""

    spark: SparkSession
    path: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        date: str = "1970-01-01T00:00:00Z",
        layout: ArchiveLayout = ArchiveLayout(),
    ) -> None:
        """Write one record dated ``date`` per row of ``page_id``, ``url`` and ``html``. Never overwrites an archive.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest id is the response, the rest revisits.
        A null ``html`` is an empty payload, a null or empty ``url`` becomes ``about:blank``, and control characters
        and spaces in URLs are percent-encoded. Null ids sort lowest. Duplicate rows produce identical records.
        """
        salted_pages = pages.select(
            col("page_id").cast("long"),
            "url",
            coalesce("html", lit("")).cast("binary").alias("payload"),
            member_salt(pages, "page_id").alias("lane"),
        ).withColumn(
            "content",
            when(length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256))),
        )
        payload_groups = aggregate_salted_groups(
            salted_pages.where(length("payload") >= min_revisit_bytes),
            "content",
            "page_id",
            pick=F.max,
        )
        canonical_pages = materialize_lookup(
            payload_groups.where(col("members") > 1).drop("members")
        )

        refers_to_page_id = when(
            ~col("leader").eqNullSafe(col("page_id")), col("leader")
        )
        write_partition = partial(
            _write_bundles, self._bundles().create().uri, date, layout
        )
        records = salted_pages.join(
            canonical_pages, ["content", "lane"], "left"
        ).select("page_id", "url", "payload", refers_to_page_id)
        records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Return each record's ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset`` within the frame."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def records(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all records, or those whose ``record_id`` or ``page_id`` is in the single-column DataFrame ``keys``.

        The columns match :class:`~tariffmill.llm.warc_records.WarcRecord`. Only frames containing a requested record
        are read, and a corrupt frame fails the job.
        """
        locations = (
            self.index()
            if keys is None
            else self.index().join(keys, keys.columns, "left_semi")
        )
        return (
            locations.select("bundle", "frame", "offset")
            .repartition(
                get_shuffle_partitions(locations),
                "bundle",
                floor(col("frame") / _FRAMES_PER_READ),
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(
                partial(_read_records, self._bundles().uri),
                from_arrow_schema(_RECORD_SCHEMA),
            )
        )

    def pages(self) -> DataFrame:
        """Return each record's ``page_id``, ``url`` and ``html``, resolving revisits to their response's payload."""
        records = self.records().withColumn("html", col("payload").cast("string"))
        return resolve_revisits(records, ["html"]).select("page_id", "url", "html")

    def _bundles(self) -> Folder:
        return Folder(self.spark, self.path) / "bundles"


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response, and add that response's page id as ``refers_to``."""
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = (
        records.where(is_revisit)
        .drop(*columns)
        .withColumn("lane", member_salt(records, "page_id"))
    )
    join_keys = ["refers_to_record", "lane"]
    referenced_responses = (
        responses.select(
            col("record_id").alias("refers_to_record"),
            col("page_id").alias("refers_to"),
            *columns,
        )
        .join(
            materialize_lookup(revisits.select(*join_keys).distinct()),
            "refers_to_record",
        )
        .dropDuplicates(join_keys)
    )
    return responses.unionByName(
        revisits.join(referenced_responses, join_keys, "left").drop("lane"),
        allowMissingColumns=True,
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), f"/{path.lstrip('/')}"
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def _build_frames(
    pages: Iterator[tuple], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[tuple]]]:
    """Yield each frame's content with the record id, page id and offset of every record in it."""
    content, entries = bytearray(), []
    for page_id, url, payload, refers_to_page_id in pages:
        record_id, record = format_record(
            page_id, url, payload, refers_to_page_id, date
        )
        entries.append((record_id, page_id, len(content)))
        content += record
        if len(content) >= frame_bytes:
            yield bytes(content), entries
            content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries


def _write_bundles(
    uri: str, date: str, layout: ArchiveLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = _file_system(uri)
    frames = _build_frames(_iter_rows(batches), date, layout.frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{directory}/{bundle}", compression=None) as file:
            writer = SeekableWriter(file, layout.level)
            for content, entries in chain([first_frame], frames):
                frame = writer.add_frame(content)
                yield _to_record_batch(
                    [
                        (record_id, page_id, bundle, frame, offset)
                        for record_id, page_id, offset in entries
                    ],
                    _INDEX_SCHEMA,
                )
                if writer.size >= layout.bundle_bytes:
                    break
            writer.finish()


def _read_records(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = _file_system(uri)
    for bundle, bundle_rows in groupby(_iter_rows(batches), itemgetter(0)):
        with fs.open_input_file(f"{directory}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame, frame_rows in groupby(bundle_rows, itemgetter(1)):
                content = reader.frame(frame)
                yield _to_record_batch(
                    [parse_record(content, offset)[0] for _, _, offset in frame_rows],
                    _RECORD_SCHEMA,
                )
