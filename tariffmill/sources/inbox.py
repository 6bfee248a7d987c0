"""Discover the deliveries in a folder and assign their file numbers.

A delivery is a UTF-8 file with any name, or a folder whose ``part-*`` files are concatenated in name order. Names
starting with a dot or an underscore are ignored. This module only uses the file listing, which Spark already holds
on the driver; no file is opened.
"""

import re
from collections.abc import Collection, Iterable
from itertools import count, groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

DEFAULT_PATTERN = "*.txt"
UNNUMBERED = "unnumbered_file"
NUMBER_TAKEN = "number_taken"

# Spark may format the same URI with either one or three slashes after the scheme.
EMPTY_HOST_PATTERN = r"(?<=:)//(?=/)"

_PART_FILE_RE = re.compile(r"/part-\d{5}[^/]*\Z", re.ASCII)
# Digits in a compression extension (.bz2, .lz4) must not match as the file number.
_LAST_NUMBER_RE = re.compile(
    r"((?<==)-\d+|\d+)(?<!\.bz2)(?<!\.lz4)\D*(\.bz2|\.lz4)?\Z", re.ASCII
)
_WILDCARD_RE = re.compile(r"[][{}*?\\]")


class Delivery(NamedTuple):
    """A delivery at ``uri`` with its files (``parts``) and either a ``file_no`` or a rejection reason (``refusal``)."""

    uri: str
    parts: tuple[str, ...]
    file_no: int | None = None
    refusal: str | None = None

    @property
    def path(self) -> str:
        return unquote(self.uri)

    @property
    def file_name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def own_number(self) -> int | None:
        """The last number in the file name, e.g. 12 for ``readings-12.txt``, if it fits in 64 bits."""
        match = _LAST_NUMBER_RE.search(self.file_name)
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def open_inbox(
    spark: SparkSession, inbox: str | list[str], pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Recursively read the text files under ``inbox`` that match ``pattern``. Files arriving later are excluded."""
    return spark.read.text(
        inbox, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def open_locations(
    spark: SparkSession, uris: Iterable[str], pattern: str = "*"
) -> DataFrame:
    """Read the given files or folders as text, escaping any glob characters in their paths."""
    return open_inbox(
        spark, [_WILDCARD_RE.sub(r"\\\g<0>", unquote(uri)) for uri in uris], pattern
    )


def group_into_deliveries(
    files: Iterable[str], inbox: str | None = None
) -> list[Delivery]:
    """Group the URIs in ``files`` into deliveries, sorted by name in code point order.

    A file directly under the fully qualified ``inbox`` path is a separate delivery, even if named like a part file.
    """

    def get_delivery_uri(file: str) -> str:
        folder = _PART_FILE_RE.sub("", file)
        return file if unquote(folder) == inbox else folder

    files = sorted(
        (re.sub(EMPTY_HOST_PATTERN, "", file) for file in files),
        key=lambda file: (len(file), file),
    )
    deliveries = [
        Delivery(uri, tuple(parts))
        for uri, parts in groupby(sorted(files, key=get_delivery_uri), get_delivery_uri)
    ]
    return sorted(deliveries, key=lambda delivery: (delivery.file_name, delivery.path))


def assign_file_numbers_from_names(
    deliveries: Iterable[Delivery], taken: Collection[int] = ()
) -> list[Delivery]:
    """Set ``file_no`` from each delivery's name, rejecting numbers that are missing, ``taken`` or already assigned."""
    taken, results = set(taken), []
    for delivery in deliveries:
        if (file_no := delivery.own_number) is None or file_no in taken:
            results.append(
                delivery._replace(
                    refusal=UNNUMBERED if file_no is None else NUMBER_TAKEN
                )
            )
        else:
            results.append(delivery._replace(file_no=file_no))
            taken.add(file_no)
    return results


def assign_missing_file_numbers(
    deliveries: list[Delivery], after: int = 0
) -> list[Delivery]:
    """Assign sequential numbers to unnumbered deliveries, starting above both the highest ``file_no`` and ``after``."""
    file_numbers = count(
        max([after, *(delivery.file_no or 0 for delivery in deliveries)]) + 1
    )
    return [
        (
            d
            if d.file_no is not None
            else d._replace(file_no=next(file_numbers), refusal=None)
        )
        for d in deliveries
    ]
