"""Versioned rule editions, for long-running jobs whose rule sheets may be replaced mid-run."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql.types import DecimalType, FloatType

from tariffmill.charging.rules import Rules
from tariffmill.schemas import INT, TEXT, build_schema
from tariffmill.storage.folder import Folder

_RULE_SCHEMA = build_schema(
    rule_kind=TEXT,
    charge_year=INT,
    category=TEXT,
    stratum=INT,
    amount=FloatType(),
    exact_amount=DecimalType(18, 2),
)
_NAME_FILE = "_name"


class RuleEdition(NamedTuple):
    number: int
    name: str
    rules: Rules


class RuleEditionStore:
    """Store of rule editions in ``folder``. All are retained, so any charge can be traced to the rules that priced it."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def publish(self, name: str, rules: Rules) -> int:
        """Publish ``rules`` as the latest edition and return its number. Tariffs, caps and floors change atomically."""
        staging_dir = self.folder / f"_draft-{uuid4().hex}"
        number = self._newest() + 1
        rules.rows.write.parquet(staging_dir.path)
        staging_dir.write_text(_NAME_FILE, name)
        staging_dir.move_to(self.folder / str(number))
        return number

    def edition(self, number: int | None = None) -> RuleEdition:
        """Load the edition with the given ``number``, defaulting to the latest."""
        number = number or self._newest()
        if not number:
            raise LookupError(f"no rules have been published in {self.folder.path}")
        folder = self.folder / str(number)
        rules_df = folder.spark.read.schema(_RULE_SCHEMA).parquet(folder.path)
        return RuleEdition(number, folder.read_text(_NAME_FILE), Rules(rules_df))

    def _newest(self) -> int:
        return max(map(int, self.folder.names()), default=0)
