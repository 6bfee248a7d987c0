-- Derby measures text in UTF-16 units, of which a character takes one or two.
CREATE TABLE {dimension} (
    "SECTOR_ID" BIGINT PRIMARY KEY,
    "SECTOR_NAME" VARCHAR(510) NOT NULL
)
