-- One row per charged record. RATE is the tariff in percent and CALCULATED_RATE the charge in money.
CREATE TABLE {facts} (
    "ID" VARCHAR(255) PRIMARY KEY,
    "YEAR" INTEGER,
    "SECTOR_ID" BIGINT NOT NULL REFERENCES {dimension} ("SECTOR_ID"),
    "STRATUM" INTEGER,
    "CONSUMPTION" DOUBLE PRECISION,
    "RATE" DOUBLE PRECISION NOT NULL,
    "CALCULATED_RATE" DOUBLE PRECISION NOT NULL
)
