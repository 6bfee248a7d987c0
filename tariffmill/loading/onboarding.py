"""Add sectors for delivered categories that have a tariff, and reprocess records rejected for a missing sector."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, row_number, zeroifnull

from tariffmill.charging.charges import charge
from tariffmill.charging.rules import Rules
from tariffmill.operators.lookups import materialize_lookup
from tariffmill.quality.records import find_unmatched_categories
from tariffmill.schemas import POSITION, REJECT
from tariffmill.storage.scratch import scratch_scope
from tariffmill.warehouse.constraints import MAX_TEXT_LENGTH
from tariffmill.warehouse.store import Warehouse


def onboard_sectors(
    records: DataFrame, rules: Rules, warehouse: Warehouse
) -> DataFrame:
    """Add the new sectors found in the loaded ``records``, backfill their facts, and return the added sectors.

    The backfill is driven only by the rejects table, so a rerun completes an interrupted run and is otherwise a no-op.
    """
    staged_sectors = warehouse.sectors.stage(
        find_new_sectors(records, rules, warehouse.sectors.read())
    )
    if not staged_sectors.kept().isEmpty():
        warehouse.sectors.append(staged_sectors)
    with scratch_scope(warehouse.spark):
        _reprocess_rejects(records, rules, warehouse)
    return staged_sectors.kept()


def find_new_sectors(records: DataFrame, rules: Rules, sectors: DataFrame) -> DataFrame:
    """Return a sector for each unknown category that exactly matches a parseable tariff and is not a misspelt sector.

    IDs continue from the highest existing ID, in code point order of sector name.
    """
    valid_tariffs = rules.of_kind("tariff").filter(col("amount").isNotNull())
    new_categories = (
        find_unmatched_categories(records, sectors)
        .filter(
            col("suggested_sector_id").isNull()
            & length("category").between(1, MAX_TEXT_LENGTH)
        )
        .join(valid_tariffs, "category", "left_semi")
    )
    # An unpartitioned window is safe here: the row count is bounded by the size of the tariff sheet.
    new_id = sectors.agg(zeroifnull(F.max("sector_id"))).scalar() + row_number().over(
        Window.orderBy("category")
    )
    return new_categories.select(
        new_id.alias("sector_id"), col("category").alias("sector_name")
    )


def _reprocess_rejects(records: DataFrame, rules: Rules, warehouse: Warehouse) -> None:
    """Reprocess rejected records that had no sector and now match one."""
    rejects = warehouse.rejects.read()
    label = f"new-sectors-{warehouse.rejects.version()}"
    retry_keys = materialize_lookup(
        rejects.filter(col("sector_id").isNull()).select(*POSITION.names)
    )
    charged = charge(
        records.join(retry_keys, POSITION.names, "left_semi"),
        rules,
        warehouse.sectors.read(),
    )

    warehouse.facts.withdraw(label)
    staged = warehouse.stage_facts(
        charged.filter(col("sector_id").isNotNull()), stored=warehouse.facts.read()
    )
    if staged.parts:
        warehouse.facts.append(staged, label)
        remaining_rejects = warehouse.rejects.read(with_lineage=True).join(
            staged.all_rows(), POSITION.names, "left_anti"
        )
        new_rejects = staged.set_aside().select(*REJECT.names)
        warehouse.rejects.replace(
            remaining_rejects.unionByName(new_rejects, allowMissingColumns=True)
        )
