WITH groups AS (
    SELECT charge_year, sector_id, count(*) AS n, list(calculated_rate ORDER BY calculated_rate) AS charges
    FROM fact_consumptions
    GROUP BY ALL
)
SELECT
    charge_year, sector_id, n AS row_count,
    charges[(5 * n + 99) // 100] AS p05, charges[(25 * n + 99) // 100] AS p25, charges[(50 * n + 99) // 100] AS p50,
    charges[(75 * n + 99) // 100] AS p75, charges[(95 * n + 99) // 100] AS p95, charges[(99 * n + 99) // 100] AS p99
FROM groups
