-- uses: screened
WITH kept AS (SELECT * FROM fact_consumptions WHERE charge_year IS DISTINCT FROM 2024),
reloaded AS (
    SELECT * FROM screened
    WHERE is_valid AND charge_year = 2024
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no, line_no, rate, calculated_rate) = 1
)
SELECT charge_year, sector_id, count(*) AS row_count, sum(calculated_rate) AS charge_sum
FROM (FROM kept UNION ALL BY NAME FROM reloaded ANTI JOIN kept USING (id))
GROUP BY ALL
