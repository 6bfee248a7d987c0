-- uses: charge_records
WITH fact_rows AS (
    SELECT 'charged' AS subject, true AS is_row, * FROM charge_records
    UNION ALL BY NAME
    SELECT 'stored' AS subject, true AS is_row, * FROM fact_consumptions
),
counted AS (
    SELECT
        subject,
        unnest(['null_id', 'repeated_id', 'long_id', 'null_sector', 'unknown_sector', 'null_rate', 'null_charge'])
            AS rule_name,
        count(is_row) AS rows_checked,
        unnest([
            count(is_row) - count(id),
            count(id) - count(DISTINCT id),
            count(*) FILTER (length(id) > 255),
            count(is_row) - count(sector_id),
            count(sector_id) - count(sector_name),
            count(is_row) - count(rate),
            count(is_row) - count(calculated_rate)
        ]) AS violations
    FROM (VALUES ('charged'), ('stored')) subjects(subject)
    LEFT JOIN fact_rows USING (subject)
    LEFT JOIN dim_sectors USING (sector_id)
    GROUP BY subject
    UNION ALL
    SELECT
        'dimension',
        unnest(['null_id', 'repeated_id', 'null_name', 'long_name']),
        count(*),
        unnest([
            count(*) - count(sector_id),
            count(sector_id) - count(DISTINCT sector_id),
            count(*) - count(sector_name),
            count(*) FILTER (length(sector_name) > 255)
        ])
    FROM dim_sectors
)
SELECT *, violations = 0 AS passed FROM counted
