"""Column expressions for text normalisation and conditional labels."""

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import btrim, coalesce, concat_ws, lit, lower, nullif, when

# Space, tab and no-break space.
PADDING_CHARS = " \t\N{NO-BREAK SPACE}"


def loose_name(name: Column | str) -> Column:
    """Trim and lowercase ``name`` for comparison. Accents and inner spaces are preserved."""
    return lower(btrim(name, lit(PADDING_CHARS)))


def warm_up_case_tables(spark: SparkSession) -> None:
    """Initialise Spark's case-mapping tables, which takes seconds on first use. Run this concurrently with other steps."""
    spark.sql("SELECT lower(letter) FROM VALUES ('Ñ') AS letters (letter)").collect()


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise``. Null conditions count as false."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items()),
        lit(otherwise)
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions in order, or null if none is true."""
    return nullif(
        concat_ws(
            ",", *(when(condition, label) for label, condition in conditions.items())
        ),
        lit(""),
    )
