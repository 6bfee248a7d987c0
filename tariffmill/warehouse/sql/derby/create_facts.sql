-- Derby measures text in UTF-16 units, of which a character takes one or two. The check counts characters.
CREATE FUNCTION {facts}_replace(original VARCHAR(510), pattern VARCHAR(10), replacement VARCHAR(1))
    RETURNS VARCHAR(510)
    LANGUAGE JAVA PARAMETER STYLE JAVA DETERMINISTIC NO SQL
    EXTERNAL NAME 'org.apache.commons.lang3.RegExUtils.replaceAll(java.lang.String,java.lang.String,java.lang.String)';

-- Derby ignores trailing spaces when it compares text. With the length in the key, ids compare exactly.
CREATE TABLE {facts} (
    "ID" VARCHAR(510) NOT NULL CHECK (LENGTH("ID") <= 255 OR LENGTH({facts}_replace("ID", '(?s).', '.')) <= 255),
    "YEAR" INTEGER,
    "SECTOR_ID" BIGINT NOT NULL REFERENCES {dimension} ("SECTOR_ID"),
    "STRATUM" INTEGER,
    "CONSUMPTION" DOUBLE PRECISION,
    "RATE" DOUBLE PRECISION NOT NULL,
    "CALCULATED_RATE" DOUBLE PRECISION NOT NULL,
    "ID_LENGTH" INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH("ID")),
    PRIMARY KEY ("ID", "ID_LENGTH")
)
