WITH categories AS (
    SELECT
        trim(destino, ' ') AS category, count(*) AS records, count(DISTINCT file_no) AS files,
        sum(consumo) AS consumption_sum
    FROM consumptions
    GROUP BY category
)
SELECT
    *,
    (
        SELECT min(sector_id) FROM dim_sectors
        WHERE lower(trim(sector_name, ' ' || chr(9) || chr(160))) = lower(trim(category, ' ' || chr(9) || chr(160)))
    ) AS suggested_sector_id
FROM categories ANTI JOIN dim_sectors ON sector_name = category
