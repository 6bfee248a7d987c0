"""A dataset directory that stores each input table as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tariffmill import schemas
from tariffmill.sources.sheets import RuleSheets

TABLES = {
    "consumptions": schemas.CONSUMPTION,
    "inbox_lines": schemas.LINE,
    "fact_consumptions": schemas.FACT,
    "dim_sectors": schemas.SECTOR,
    "tariff_rates": schemas.TARIFF_SHEET,
    "charge_caps": schemas.CAP_SHEET,
    "charge_floors": schemas.FLOOR_SHEET,
    "tariff_proposals": schemas.PROPOSAL_SHEET,
}


@dataclass(frozen=True)
class Dataset:
    """Typed access to the tables under ``path``. Tables are read on demand."""

    spark: SparkSession
    path: str

    def consumptions(self) -> DataFrame:
        """Read the delivered records, keyed by file and line number. They are typed but not cleaned or validated."""
        return self.read("consumptions")

    def inbox_lines(self) -> DataFrame:
        """Read the raw lines of delivered files."""
        return self.read("inbox_lines")

    def facts(self) -> DataFrame:
        """Read the fact table written by previous loads."""
        return self.read("fact_consumptions")

    def sectors(self) -> DataFrame:
        return self.read("dim_sectors")

    def sheets(self) -> RuleSheets:
        return RuleSheets(
            self.read("tariff_rates"),
            self.read("charge_caps"),
            self.read("charge_floors"),
        )

    def proposals(self) -> DataFrame:
        """Read the proposed tariff sheets, each a full replacement for the current sheet."""
        return self.read("tariff_proposals")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self._path_of(name))

    def write(self, name: str, df: DataFrame) -> None:
        """Write a new table, failing if it already exists."""
        df.select(*TABLES[name].names).to(TABLES[name]).write.parquet(
            self._path_of(name)
        )

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
