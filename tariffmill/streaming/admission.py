"""Select which files from a file stream to read, so that each delivery is read in full and exactly once."""

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tariffmill.operators.lookups import find_existing_values, create_local_df
from tariffmill.sources.inbox import (
    Delivery,
    group_into_deliveries,
    assign_file_numbers_from_names,
    open_locations,
)
from tariffmill.storage.table import Table

log = logging.getLogger(__name__)

LATE_PART = "late_part"


def register_deliveries(
    files_df: DataFrame, registry: Table, batch_label: str
) -> list[Delivery]:
    """Record a micro-batch's files in ``registry`` and return the deliveries it should read.

    The first file of a delivery registers all of its parts, which later micro-batches then skip. A file is recorded
    with a ``refusal`` and not read if its name has no file number or one already in use, or if it is a part that
    arrived after its delivery was read. A replayed micro-batch ignores its own earlier entries and is re-evaluated.
    """
    spark = files_df.sparkSession
    registered_df = registry.read().filter(col("increment") != batch_label)
    file_rows = files_df.collect()
    batch_deliveries = group_into_deliveries(row.uri for row in file_rows)
    known_paths = find_existing_values(
        registered_df, "delivery", [delivery.path for delivery in batch_deliveries]
    )

    new_deliveries = [
        delivery for delivery in batch_deliveries if delivery.path not in known_paths
    ]
    if folders := [
        delivery.uri for delivery in new_deliveries if delivery.parts != (delivery.uri,)
    ]:
        parts = open_locations(spark, folders, file_rows[0].pattern).inputFiles()
        complete_by_uri = {
            delivery.uri: delivery for delivery in group_into_deliveries(parts)
        }
        new_deliveries = [
            complete_by_uri.get(delivery.uri, delivery) for delivery in new_deliveries
        ]
    to_register = assign_file_numbers_from_names(
        new_deliveries,
        taken=find_existing_values(
            registered_df,
            "file_no",
            [delivery.own_number for delivery in new_deliveries],
        ),
    )
    to_register += _find_late_parts(
        [delivery for delivery in batch_deliveries if delivery.path in known_paths],
        registered_df,
    )

    entries = [
        (unquote(part), d.path, d.file_no, d.refusal, batch_label)
        for d in to_register
        for part in d.parts
    ]
    if entries:
        registry.append(
            create_local_df(spark, entries, registry.schema).coalesce(1), batch_label
        )
    for path, _, _, rejection_reason, _ in entries:
        if rejection_reason:
            log.warning("%s is not read: %s", path, rejection_reason)
    return [delivery for delivery in to_register if not delivery.refusal]


def _find_late_parts(
    known_deliveries: Sequence[Delivery], registered_df: DataFrame
) -> list[Delivery]:
    registered_paths = find_existing_values(
        registered_df,
        "path",
        [unquote(part) for delivery in known_deliveries for part in delivery.parts],
    )
    return [
        Delivery(delivery.uri, (part,), refusal=LATE_PART)
        for delivery in known_deliveries
        for part in delivery.parts
        if unquote(part) not in registered_paths
    ]
