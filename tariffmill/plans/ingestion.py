"""Plans that ingest raw text files and rule sheets."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.charging.rules import RULE_KEY, Rules
from tariffmill.loading.refresh import ingest
from tariffmill.plans.sandbox import Sandbox
from tariffmill.sources.dataset import Dataset
from tariffmill.sources.headers import with_headers
from tariffmill.sources.inference import infer_column_types
from tariffmill.sources.records import parse_lines, parse_spreadsheet_exports
from tariffmill.sources.replay import with_stored_line_numbers, write_deliveries
from tariffmill.sources.sheets import read_sheets, write_sheets


def ingest_consumption_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text files in the inbox directory into typed records, quarantining malformed lines.

    Returns one row per valid line, with its file and line number. Empty fields are null and strings are not trimmed.
    """
    sandbox = Sandbox(spark, data_dir)
    inbox_dir = sandbox.folder / "inbox"
    write_deliveries(sandbox.inbox_lines(), inbox_dir)
    return with_stored_line_numbers(
        ingest(inbox_dir.path, sandbox.empty_warehouse()).records(),
        sandbox.inbox_lines(),
    )


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each malformed line with its source location and error reason, so the sender can fix it.

    Returns one row per malformed line, exactly as received. ``reason`` is the first error found when checking the
    header, fields, year, stratum and amount, in that order.
    """
    sandbox = Sandbox(spark, data_dir)
    quarantine_table = sandbox.empty_warehouse().quarantine
    quarantine_table.replace(
        parse_lines(with_headers(sandbox.inbox_lines())).malformed()
    )
    return quarantine_table.read()


def recover_locale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined records whose only error is a consumption value in Spanish number format.

    Returns one record per recovered line: ``1.234,56`` is parsed, while the ambiguous ``1,234.56`` stays quarantined.
    """
    return parse_lines(with_headers(Dataset(spark, data_dir).inbox_lines())).recovered()


def recover_semicolon_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from semicolon-delimited spreadsheet exports that were quarantined in full.

    Returns one record per valid line in those files.
    """
    return parse_spreadsheet_exports(Dataset(spark, data_dir).inbox_lines()).records()


def delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's skipped, parsed, malformed and recoverable line counts for its sender.

    Returns one row per file. The skipped, parsed and malformed counts sum to the file's total line count.
    """
    return parse_lines(with_headers(Dataset(spark, data_dir).inbox_lines())).receipts()


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values and flag those incompatible with the declared schema.

    Returns one row per file and header field, with the narrowest of int, bigint, double and string that fits its values.
    """
    return infer_column_types(Dataset(spark, data_dir).inbox_lines())


def load_rule_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tariff, cap and floor sheets as CSV files and parse their Spanish-format amounts and percentages.

    Returns one row per sheet row, including duplicates. Unparseable values are null.
    """
    sandbox = Sandbox(spark, data_dir)
    write_sheets(sandbox.sheets(), sandbox.folder.path)
    return Rules.parse(read_sheets(spark, sandbox.folder.path)).rows.select(
        *RULE_KEY, "amount"
    )
