"""Parse typed charging rules and join them to records.

Tariffs match on category (case-insensitive), and also on stratum if the record's category is exactly
``Residencial``. Caps match on year and exact category, and floors on year. Null keys never match. The sheets are
maintained by hand, so a record can match zero or multiple rules of each kind.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    trim,
    when,
)

from tariffmill.functions.money import MONEY_TYPE
from tariffmill.functions.numbers import (
    normalise_spanish_amount,
    normalise_percent,
    to_integer,
    to_number,
)
from tariffmill.operators.lookups import fits_broadcast
from tariffmill.sources.sheets import RuleSheets
from tariffmill.storage.scratch import materialise

# The only category whose tariff depends on the stratum.
RESIDENTIAL = "Residencial"

RULE_KEY = ["rule_kind", "charge_year", "category", "stratum"]

_MAX_PROPOSALS = 1000


def tariff_key() -> Column:
    """Build a record's single tariff join key. Lowercased keys cannot collide with residential keys."""
    category = col("category")
    return when(category == RESIDENTIAL, concat(category, "stratum")).otherwise(
        lower(category)
    )


def parse_tariffs(sheet: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse a tariff sheet into typed rules, retaining ``passthrough_cols``."""
    columns = _rule_columns(
        "tariff",
        normalise_percent(col("tarifa")),
        category=trim("destino"),
        stratum=to_integer(col("estrato")),
    )
    return sheet.select(*passthrough_cols, *columns)


def proposal_names(proposals: DataFrame) -> list[str]:
    """Return the sorted names of the hand-written draft tariff sheets; raise if there are more than ``_MAX_PROPOSALS``."""
    names = proposals.select("proposal").dropna().distinct().take(_MAX_PROPOSALS + 1)
    if len(names) > _MAX_PROPOSALS:
        raise ValueError(f"there are more than {_MAX_PROPOSALS} draft tariff sheets")
    return sorted(name for (name,) in names)


def summarise_tariffs(tariffs: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate typed ``tariffs`` into a match count and rate range per ``group_cols`` and ``tariff_key``."""
    return (
        _explode_tariff_keys(tariffs)
        .groupBy(*group_cols, "tariff_key")
        .agg(
            count("*").alias("tariff_matches"),
            F.min("amount").cast("double").alias("lowest_rate"),
            F.max("amount").cast("double").alias("highest_rate"),
        )
    )


@dataclass(frozen=True)
class Rules:
    """All rules as one table: ``RULE_KEY``, the 32-bit ``amount`` that billing uses and the ``exact_amount``."""

    rows: DataFrame

    @classmethod
    def parse(cls, sheets: RuleSheets) -> Rules:
        """Parse every sheet row into a typed rule. Duplicates are kept, and unparseable cells become null."""
        year = to_integer(col("anio"))
        cap_cols = _rule_columns(
            "cap",
            normalise_spanish_amount(col("maximo")),
            charge_year=year,
            category=col("destino"),
        )
        floor_cols = _rule_columns(
            "floor", normalise_spanish_amount(col("minimo")), charge_year=year
        )
        return cls(
            parse_tariffs(sheets.tariffs)
            .union(sheets.caps.select(cap_cols))
            .union(sheets.floors.select(floor_cols))
        )

    def stored(self) -> Rules:
        """Materialise a snapshot of the rules, so that a multi-step job is not affected by sheet edits mid-run."""
        return Rules(materialise(self.rows))

    def of_kind(self, kind: str) -> DataFrame:
        return self.rows.filter(col("rule_kind") == kind)

    def attach_all(self, df: DataFrame) -> DataFrame:
        """Join rules on ``charge_year``, ``category`` and ``stratum``, giving one row per input row and match combination.

        Adds ``rate``, ``cap_amount`` and ``floor_amount`` as doubles; ``cap_money`` and ``floor_money``, the
        bounds rounded to cents; and the decimals ``exact_rate``, ``exact_cap`` and ``exact_floor``.
        """
        amount = col("amount").cast("double")
        exact = col("exact_amount")
        rounded = F.round(amount, 2)

        def select_bounds(kind: str, *join_keys: str) -> DataFrame:
            amount_cols = [
                amount.alias(f"{kind}_amount"),
                rounded.alias(f"{kind}_money"),
                exact.alias(f"exact_{kind}"),
            ]
            return self.of_kind(kind).select(*join_keys, *amount_cols)

        tariffs = _explode_tariff_keys(self.of_kind("tariff"))
        tariffs = tariffs.select(
            "tariff_key", amount.alias("rate"), exact.alias("exact_rate")
        )
        return self._attach(
            df,
            tariffs,
            select_bounds("cap", "charge_year", "category"),
            select_bounds("floor", "charge_year"),
        )

    def attach_summary(self, df: DataFrame) -> DataFrame:
        """Return exactly one row per input row, with match counts per rule kind, the rate range and the lowest bounds.

        ``lowest_cap`` and ``lowest_floor`` are rounded to cents. ``floor_is_missing`` is true if any corresponding row
        of :meth:`attach_all` would have a null floor amount.
        """
        min_amount = F.round(F.min("amount").cast("double"), 2)
        caps = self.of_kind("cap").groupBy("charge_year", "category")
        floors = self.of_kind("floor").groupBy("charge_year")
        summary_df = self._attach(
            df,
            summarise_tariffs(self.of_kind("tariff")),
            caps.agg(count("*").alias("cap_matches"), min_amount.alias("lowest_cap")),
            floors.agg(
                count("*").alias("floor_matches"),
                min_amount.alias("lowest_floor"),
                bool_or(col("amount").isNull()).alias("floor_is_missing"),
            ),
        )
        return summary_df.fillna(
            {
                "tariff_matches": 0,
                "cap_matches": 0,
                "floor_matches": 0,
                "floor_is_missing": True,
            }
        )

    @cached_property
    def _are_small(self) -> bool:
        return fits_broadcast(self.rows)

    def _attach(
        self, df: DataFrame, tariffs: DataFrame, caps: DataFrame, floors: DataFrame
    ) -> DataFrame:
        if self._are_small:
            tariffs, caps, floors = map(broadcast, (tariffs, caps, floors))
        return (
            df.withColumn("tariff_key", tariff_key())
            .join(tariffs, "tariff_key", "left")
            .join(caps, ["charge_year", "category"], "left")
            .join(floors, "charge_year", "left")
        )


def _rule_columns(
    kind: str,
    amount_text: Column,
    charge_year: Column | None = None,
    category: Column | None = None,
    stratum: Column | None = None,
) -> list[Column]:
    return [
        lit(kind).alias("rule_kind"),
        lit(charge_year).cast("int").alias("charge_year"),
        lit(category).cast("string").alias("category"),
        lit(stratum).cast("int").alias("stratum"),
        F.round(to_number(amount_text, "float"), 2).alias("amount"),
        to_number(amount_text, MONEY_TYPE).alias("exact_amount"),
    ]


def _explode_tariff_keys(tariffs: DataFrame) -> DataFrame:
    """Explode each tariff into one row per matching :func:`tariff_key`, so that the lookup is a plain equi-join."""
    category_key = lower("category")
    residential_key = when(
        category_key == RESIDENTIAL.lower(), concat(lit(RESIDENTIAL), "stratum")
    )
    return tariffs.withColumn(
        "tariff_key", explode(array(category_key, residential_key))
    ).dropna(subset="tariff_key")
