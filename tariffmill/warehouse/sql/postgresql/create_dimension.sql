-- The sectors that facts refer to.
CREATE TABLE {dimension} (
    "SECTOR_ID" BIGINT PRIMARY KEY,
    "SECTOR_NAME" VARCHAR(255) NOT NULL
)
