"""Incremental loads for the fact table. Each is safe to rerun and updates the facts in one atomic commit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tariffmill.operators.lookups import materialize_lookup, null_safe_join
from tariffmill.schemas import REJECT, WITHDRAWAL
from tariffmill.storage.scratch import materialise
from tariffmill.storage.table import LAYER_COLUMN
from tariffmill.warehouse.constraints import validate_rows, is_accepted
from tariffmill.warehouse.store import (
    Warehouse,
    fact_partition,
    collect_partitions,
    get_year_partition,
)


def append_facts(charged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the first valid row per new id, leaving existing facts as is; return all rows with any reject ``reasons``."""
    staged = warehouse.stage_facts(charged, stored=warehouse.facts.read())
    warehouse.rejects.replace(staged.set_aside())
    warehouse.facts.append(staged)
    return staged.all_rows()


def replace_year(charged: DataFrame, warehouse: Warehouse, year: int) -> None:
    """Reload ``year`` from its rows in ``charged``. Ids already stored under other years stay there and are rejected.

    Only that year's partition is rewritten; from other partitions, only the ids are read.
    """
    in_year = col("charge_year").eqNullSafe(year)
    partitions = [get_year_partition(year)]
    staged = warehouse.stage_facts(
        charged.filter(in_year), stored=warehouse.facts.read().filter(~in_year)
    )
    warehouse.rejects.replace(staged.set_aside())
    retained_facts = warehouse.facts.read(partitions, with_lineage=True).filter(
        ~in_year
    )
    warehouse.facts.replace_partitions(partitions, staged, retained_facts)


def merge_corrections(
    charged: DataFrame, warehouse: Warehouse, increment: str | None = None
) -> None:
    """Upsert the latest valid row per id from ``charged``, unless the stored fact came from a later line.

    Rows are charged and written once, without a shuffle, and no stored fact is read or rewritten: they are merged on
    read by :func:`~tariffmill.warehouse.corrections.apply_corrections`. Compact the fact table after a large merge.
    Invalid rows overwrite the rejects table, or are appended to it if an ``increment`` name is given.
    """
    validated = validate_rows(charged, warehouse.sectors.read())
    layer = lit(warehouse.facts.version()).cast("long")
    staged = warehouse.facts.stage(
        validated.withColumn(LAYER_COLUMN, layer), keep=is_accepted()
    )
    if increment:
        warehouse.rejects.append(staged.set_aside(), label=increment)
    else:
        warehouse.rejects.replace(staged.set_aside())
    warehouse.facts.merge(staged, label=increment)


def withdraw_files(
    files: DataFrame, charged: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Delete the facts whose ``file_no`` is in ``files``, and return one audit row per deleted fact.

    Each deleted fact moves to the rejects as ``withdrawn_file``. Its id's first valid row from the other files in
    ``charged``, if any, replaces it and is removed from the rejects. Only partitions with deletions are rewritten.
    Deletions are appended to the audit table before any fact changes, under a run id that is stable across retries.
    Remove the files from the inbox as well, or the next load will ingest them again.
    """
    run_id = f"withdrawal-{warehouse.facts.version()}"
    files = materialize_lookup(files.select("file_no").distinct())
    deleted_facts = materialise(
        null_safe_join(
            warehouse.facts.read(with_lineage=True), files, ["file_no"], "left_semi"
        )
    )
    deleted_ids = materialize_lookup(deleted_facts.select("id"))
    candidates = null_safe_join(
        null_safe_join(charged, files, ["file_no"], "left_anti"),
        deleted_ids,
        ["id"],
        "left_semi",
    )
    staged_replacements = warehouse.stage_facts(materialise(candidates))

    replacements = staged_replacements.kept().select(
        "id",
        col("file_no").alias("successor_file_no"),
        col("calculated_rate").alias("new_charge"),
    )
    deletions = deleted_facts.select(
        "id",
        "file_no",
        col("calculated_rate").alias("old_charge"),
        lit(run_id).alias("run"),
    )
    staged_audit = warehouse.withdrawals.stage(
        deletions.join(replacements, "id", "left")
    )
    if affected_partitions := collect_partitions(deleted_facts, fact_partition()):
        warehouse.withdrawals.append(staged_audit, run_id)
        warehouse.rejects.withdraw(run_id)
        warehouse.rejects.replace(
            _upsert_rejects(
                warehouse, files, deleted_ids, staged_replacements.set_aside()
            )
        )
        warehouse.rejects.append(
            deleted_facts.withColumn("reasons", lit("withdrawn_file")), run_id
        )
        retained_facts = null_safe_join(
            warehouse.facts.read(affected_partitions, with_lineage=True),
            files,
            ["file_no"],
            "left_anti",
        )
        warehouse.facts.replace_partitions(
            affected_partitions, staged_replacements, retained_facts
        )
    return staged_audit.kept().select(*WITHDRAWAL.names)


def _upsert_rejects(
    warehouse: Warehouse, files: DataFrame, ids: DataFrame, new_rejects: DataFrame
) -> DataFrame:
    """Return the rejects, with ``new_rejects`` replacing the rows that match ``ids`` and are not from ``files``."""
    rejects = warehouse.rejects.read(with_lineage=True)
    withdrawn_file_rejects, other_file_rejects = (
        null_safe_join(rejects, files, ["file_no"], how)
        for how in ("left_semi", "left_anti")
    )
    retained_rejects = withdrawn_file_rejects.union(
        null_safe_join(other_file_rejects, ids, ["id"], "left_anti")
    )
    return retained_rejects.unionByName(
        new_rejects.select(*REJECT.names), allowMissingColumns=True
    )
