"""Look up plans and their SQL cross-checks by name."""

import inspect
import re
from collections.abc import Callable, Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tariffmill.plans import (
    charging,
    ingestion,
    loading,
    models,
    quality,
    reports,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files(__package__) / "sql"


def get_all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules by name, in definition order."""
    return {
        name: member
        for module in (ingestion, charging, loading, quality, reports, models, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_cross_check(plan_name: str) -> bool:
    return (_SQL_DIR / f"{plan_name}.sql").is_file()


def get_cross_check_sql(plan_name: str) -> str:
    """Return a simple DuckDB reference query that computes the plan's expected output from the input tables."""
    return build_query_with_ctes(plan_name, {})


def build_query_with_ctes(name: str, overrides: Mapping[str, str]) -> str:
    """Build a complete query from the script ``name``, looking up scripts in ``overrides`` and then in ``sql/``.

    A script declares its dependencies in a ``-- uses:`` line; they become common table expressions (CTEs).
    ``a as b`` substitutes script ``a`` for script ``b`` in all dependencies listed after it.
    """
    scripts: dict[str, str] = {}

    def collect_scripts(entry: str) -> None:
        script_name, _, alias = entry.partition(" as ")
        sql = overrides.get(script_name) or (_SQL_DIR / f"{script_name}.sql").read_text(
            encoding="utf-8"
        )
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                collect_scripts(dependency)
        scripts.setdefault(alias or script_name, sql)

    collect_scripts(name)
    ctes = ",\n".join(
        f"{script_name} AS (\n{sql})" for script_name, sql in scripts.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
