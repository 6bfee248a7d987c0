"""Explicit schemas for all inputs and stored tables, so that reads never need schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the named ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Deliveries. Source column names are Spanish for year, category, residential stratum and consumption.
POSITION = build_schema(file_no=LONG, line_no=LONG)
LINE = build_schema(POSITION, line_text=TEXT)
READING = build_schema(anio=INT, destino=TEXT, estrato=INT, consumo=DOUBLE)
RECORD = build_schema(build_schema(id=TEXT), READING)
CONSUMPTION = build_schema(RECORD, POSITION, received_at=TimestampNTZType())

# Manually maintained rule sheets. All columns are read as strings and parsed later.
TARIFF_SHEET = build_schema(destino=TEXT, estrato=TEXT, tarifa=TEXT)
CAP_SHEET = build_schema(anio=TEXT, destino=TEXT, maximo=TEXT)
FLOOR_SHEET = build_schema(anio=TEXT, minimo=TEXT)
PROPOSAL_SHEET = build_schema(build_schema(proposal=TEXT), TARIFF_SHEET)

# Warehouse. ``rate`` is the tariff as a percentage and ``calculated_rate`` is the monetary charge.
SECTOR = build_schema(sector_id=LONG, sector_name=TEXT)
FACT = build_schema(
    id=TEXT,
    charge_year=INT,
    sector_id=LONG,
    stratum=INT,
    consumption=DOUBLE,
    rate=DOUBLE,
    calculated_rate=DOUBLE,
)
LINEAGE = build_schema(POSITION, batch_start=LONG, merge_action=TEXT)
CHARGE = build_schema(POSITION, FACT)
REJECT = build_schema(CHARGE, reasons=TEXT)
QUARANTINE = build_schema(LINE, reason=TEXT)
FILE_NAME = build_schema(file_name=TEXT)

# Load metadata and audit tables.
BATCH = build_schema(file_no=LONG, batch_start=LONG)
_LEDGER_METRICS = build_schema(
    rows_charged=LONG, charge_sum=DOUBLE, running_rows=LONG, running_sum=DOUBLE
)
BATCH_LEDGER = build_schema(
    build_schema(BATCH, batch_end=LONG, records=LONG), _LEDGER_METRICS
)
FILE_LEDGER = build_schema(
    build_schema(file_no=LONG, records=LONG, batches=LONG), _LEDGER_METRICS
)
BATCH_OUTCOME = build_schema(
    BATCH,
    outcome=TEXT,
    rows_offered=LONG,
    rows_stored=LONG,
    stored_sum=DOUBLE,
    batch_size=INT,
)
LOAD_PROGRESS = build_schema(BATCH, wave=LONG, rows_offered=LONG, batch_size=INT)
FILE_DECISION = build_schema(
    file_no=LONG, decision=TEXT, records=LONG, bad_records=LONG, original_file_no=LONG
)
DELIVERY = build_schema(
    build_schema(file_name=TEXT, path=TEXT, run_no=INT, delivery_no=LONG),
    build_schema(
        records_read=LONG,
        malformed_lines=LONG,
        rows_loaded=LONG,
        rows_rejected=LONG,
        loaded_sum=DOUBLE,
    ),
)
AUDIT_RUN = build_schema(run=TEXT)
ADJUSTMENT = build_schema(
    id=TEXT,
    status=TEXT,
    old_rate=DOUBLE,
    new_rate=DOUBLE,
    old_charge=DOUBLE,
    new_charge=DOUBLE,
    adjustment=DOUBLE,
)
WITHDRAWAL = build_schema(
    id=TEXT, file_no=LONG, old_charge=DOUBLE, successor_file_no=LONG, new_charge=DOUBLE
)
REPORT = build_schema(
    row_count=LONG,
    charge_avg=DOUBLE,
    charge_sum=DOUBLE,
    charge_min=DOUBLE,
    charge_max=DOUBLE,
)
RUN = build_schema(
    build_schema(
        run_id=TEXT,
        files=LONG,
        malformed_lines=LONG,
        records_read=LONG,
        rows_charged=LONG,
        rows_rejected=LONG,
    ),
    REPORT,
)

# Accounting. ``entry`` is a posting or a reversal; both record the month the fact was reversed, if any.
JOURNAL = build_schema(
    build_schema(close_month=DateType(), entry=TEXT, id=TEXT),
    POSITION,
    build_schema(charge_year=INT, calculated_rate=DOUBLE, reversed_in=DateType()),
)
MONTHLY_BALANCE = build_schema(
    build_schema(
        close_month=DateType(), charge_year=INT, posted_rows=LONG, posted_sum=DOUBLE
    ),
    build_schema(
        reversed_rows=LONG, reversed_sum=DOUBLE, closing_rows=LONG, closing_sum=DOUBLE
    ),
)

# Tables maintained by streaming jobs.
WATCHED_FILE = build_schema(
    path=TEXT, delivery=TEXT, file_no=LONG, refusal=TEXT, increment=TEXT
)
EDITION_CHARGE = build_schema(CHARGE, edition_no=INT, edition=TEXT)
RUNNING_REPORT = build_schema(build_schema(charge_year=INT, sector_id=LONG), REPORT)
DAILY_INTAKE = build_schema(
    received_day=DateType(),
    rows_charged=LONG,
    invalid_rows=LONG,
    prior_year_rows=LONG,
    charge_sum=DOUBLE,
)
