-- The figures that close a run, computed by the database over what it really holds.
SELECT
    CAST(COUNT(*) AS BIGINT) AS "row_count",
    AVG("CALCULATED_RATE") AS "charge_avg",
    SUM("CALCULATED_RATE") AS "charge_sum",
    MIN("CALCULATED_RATE") AS "charge_min",
    MAX("CALCULATED_RATE") AS "charge_max"
FROM {facts}
