-- The charged rows with their own faults, and whether each is the first valid row of its id.
-- uses: charge_records
WITH checked AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN id IS NULL THEN 'null_id' END,
            CASE WHEN length(id) > 255 THEN 'long_id' END,
            CASE WHEN sector_id IS NULL THEN 'null_sector' END,
            CASE WHEN rate IS NULL THEN 'null_rate' END,
            CASE WHEN calculated_rate IS NULL THEN 'null_charge' END
        ) AS faults,
        faults = '' AS is_valid
    FROM charge_records
)
SELECT
    *,
    is_valid AND row_number() OVER (PARTITION BY id, is_valid ORDER BY file_no, line_no, rate, calculated_rate) = 1
        AS is_loaded
FROM checked
