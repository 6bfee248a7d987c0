"""Merge-on-read logic that applies corrections when the fact table is read or compacted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from tariffmill.functions.text import first_matching_label
from tariffmill.operators.lookups import split_by_keys
from tariffmill.schemas import FACT, POSITION
from tariffmill.storage.table import LAYER_COLUMN
from tariffmill.warehouse.constraints import get_latest_per_id


def apply_corrections(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction for each id into ``facts``, unless the existing fact came from a later line.

    Among corrections from the same line, the most recently merged takes precedence. The ``merge_action`` of a
    corrected fact is ``inserted``, ``updated``, or ``unchanged`` if a later line has the same values. As long as
    ``corrections`` is small, unaffected facts are not shuffled.
    """
    values = struct(*FACT.names[1:])
    position = struct(*POSITION.names)

    def build_join_side(df: DataFrame, alias: str) -> DataFrame:
        payload = struct(
            values.alias("values"),
            position.alias("position"),
            struct(*facts.columns).alias("row"),
        )
        return df.select("id", payload.alias(alias))

    affected_df, unaffected_df = split_by_keys(facts, corrections, "id")
    old, new = col("old"), col("new")
    has_changed = new["values"] != old["values"]
    should_apply = (
        old.isNull()
        | (new.position > old.position)
        | ((new.position == old.position) & has_changed)
    )
    merge_action = first_matching_label(
        {"inserted": old.isNull(), "updated": has_changed}, otherwise="unchanged"
    )
    merged_df = (
        build_join_side(affected_df, "old")
        .join(
            build_join_side(
                get_latest_per_id(corrections, then_by=[LAYER_COLUMN]), "new"
            ),
            "id",
            "full",
        )
        .select(
            inline(
                array(
                    when(
                        should_apply, new.row.withField("merge_action", merge_action)
                    ).otherwise(old.row)
                )
            )
        )
    )
    return merged_df if unaffected_df is None else merged_df.unionByName(unaffected_df)
