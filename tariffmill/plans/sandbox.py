"""Input data and an isolated scratch folder for running a plan."""

from functools import cached_property

from pyspark.sql import DataFrame

from tariffmill.charging.charges import charge
from tariffmill.charging.rules import Rules
from tariffmill.concurrency import run_concurrently
from tariffmill.sources.dataset import Dataset
from tariffmill.storage.folder import Folder
from tariffmill.storage.scratch import create_scratch_folder
from tariffmill.warehouse.store import Warehouse


class Sandbox(Dataset):
    """A :class:`Dataset` with its own scratch ``folder``, kept for the lifetime of the Spark application."""

    @cached_property
    def folder(self) -> Folder:
        return create_scratch_folder(self.spark)

    @cached_property
    def rules(self) -> Rules:
        return Rules.parse(self.sheets())

    def charged(self) -> DataFrame:
        """Return all delivered records, charged under the current rules."""
        return charge(self.consumptions(), self.rules, self.sectors())

    def empty_warehouse(self, name: str = "warehouse") -> Warehouse:
        """Return a new warehouse with no tables."""
        return Warehouse(self.spark, (self.folder / name).path)

    def warehouse(self, name: str = "warehouse", with_facts: bool = False) -> Warehouse:
        """Create a warehouse seeded with the dataset's sector dimension and, if ``with_facts`` is set, its facts."""
        warehouse = self.empty_warehouse(name)
        run_concurrently(
            self.spark,
            lambda: warehouse.sectors.replace(self.sectors()),
            lambda: (
                warehouse.facts.replace(self.facts())
                if with_facts
                else warehouse.facts.create()
            ),
        )
        return warehouse
