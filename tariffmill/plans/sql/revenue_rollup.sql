SELECT
    CASE grouping(charge_year, sector_id, stratum)
        WHEN 0 THEN 'stratum' WHEN 1 THEN 'sector' WHEN 3 THEN 'year' ELSE 'total'
    END AS grain,
    charge_year, sector_id, stratum,
    count(*) AS row_count, sum(consumption) AS consumption_sum, sum(calculated_rate) AS charge_sum
FROM fact_consumptions
GROUP BY ROLLUP (charge_year, sector_id, stratum)
