"""Checkpointed load that can resume after any interruption without losing, duplicating or reloading rows."""

import logging
from collections import deque
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64, zeroifnull

from tariffmill.charging.charges import charge
from tariffmill.charging.rules import Rules
from tariffmill.loading.batches import BATCH_KEY, DEFAULT_BATCH_SIZE, Batching
from tariffmill.loading.ledger import aggregate_stored_by_batch
from tariffmill.warehouse.store import Warehouse

log = logging.getLogger(__name__)

DEFAULT_WAVES = 4

_BATCHES_SAMPLED_PER_WAVE = 100


class ResumableLoad:
    """Loads the pending batches of ``records``, determined solely from the input and the load progress table.

    Consecutive batches are grouped into at most ``waves`` waves, each charged and committed as one parallel job,
    so an interruption loses at most one wave of work. A wave is written before it is checkpointed; anything an
    earlier attempt wrote without a checkpoint is rolled back on resume.
    """

    def __init__(
        self,
        records: DataFrame,
        rules: Rules,
        warehouse: Warehouse,
        batch_size: int = DEFAULT_BATCH_SIZE,
        waves: int = DEFAULT_WAVES,
    ):
        if waves < 1:
            raise ValueError("a load takes at least one wave")
        progress = warehouse.load_progress.read()
        last_wave, recorded_size = progress.agg(
            zeroifnull(F.max("wave")), F.max("batch_size")
        ).first()
        if recorded_size not in (None, batch_size):
            raise ValueError(
                f"the stopped load used batches of {recorded_size} records, not {batch_size}"
            )

        self._warehouse = warehouse
        self._batch_size = batch_size
        self._wave = last_wave + 1
        batching = Batching(records, batch_size)
        pending_batches = batching.batches().join(progress, BATCH_KEY, "left_anti")
        pending_records = (
            batching.records_of(pending_batches) if last_wave else batching.numbered()
        )
        charged = charge(
            pending_records, rules, warehouse.sectors.read(), keep=["batch_start"]
        )
        self._pending = deque(
            charged.filter(is_in_wave)
            for is_in_wave in _split_into_waves(pending_batches, waves)
        )

    @property
    def waves_left(self) -> int:
        return len(self._pending)

    def store_next(self) -> DataFrame:
        """Write the next wave's facts and rejects idempotently, and return all of its rows."""
        warehouse = self._warehouse
        label = f"wave-{self._wave}"
        warehouse.facts.withdraw(label)
        staged = warehouse.stage_facts(self._pending[0], stored=warehouse.facts.read())
        # Treat IDs from earlier waves as ordinary duplicates so reject reasons do not depend on wave boundaries.
        warehouse.rejects.append(
            staged.set_aside().replace("already_stored", "repeated_id", "reasons"),
            label,
        )
        warehouse.facts.append(staged, label)
        return staged.all_rows()

    def commit_next(self) -> None:
        """Write the next wave, then checkpoint its batches once the write has succeeded."""
        batches = (
            self.store_next().groupBy(*BATCH_KEY).agg(count("*").alias("rows_offered"))
        )
        metadata_columns = {
            "wave": lit(self._wave),
            "batch_size": lit(self._batch_size),
        }
        self._warehouse.load_progress.append(batches.withColumns(metadata_columns))
        log.info("committed wave %d", self._wave)
        self._pending.popleft()
        self._wave += 1

    def finish(self) -> None:
        while self._pending:
            self.commit_next()


def build_progress_report(warehouse: Warehouse) -> DataFrame:
    """Return the loaded and rejected row counts and the loaded charge total for each checkpointed batch."""
    batches = (
        warehouse.load_progress.read()
        .join(aggregate_stored_by_batch(warehouse), BATCH_KEY, "left")
        .fillna(0)
    )
    return batches.select(
        *BATCH_KEY,
        col("rows_stored").alias("rows_loaded"),
        (col("rows_offered") - col("rows_stored")).alias("rows_rejected"),
        col("stored_sum").alias("loaded_sum"),
    )


def _split_into_waves(batches: DataFrame, waves: int) -> list[Column]:
    """Return predicates that split ``batches`` into at most ``waves`` contiguous, non-empty ranges of similar size."""
    sample = sorted(
        batches.orderBy(xxhash64(*BATCH_KEY)).take(waves * _BATCHES_SAMPLED_PER_WAVE)
    )
    if not sample:
        return []
    starts = sorted({sample[len(sample) * wave // waves] for wave in range(waves)})
    boundaries = [lit(True), *map(_is_at_or_after_batch, starts[1:]), lit(False)]
    return [
        reached_start & ~reached_end
        for reached_start, reached_end in pairwise(boundaries)
    ]


def _is_at_or_after_batch(batch: Row) -> Column:
    """Match rows in ``batch`` or any later batch, in a form that allows predicate pushdown on ``file_no``."""
    file_no = col("file_no")
    return (file_no > batch.file_no) | (
        (file_no == batch.file_no) & (col("batch_start") >= batch.batch_start)
    )
