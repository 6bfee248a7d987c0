-- The facts and charges of each sector and year.
SELECT sector_id, charge_year, count(*) AS row_count, sum(calculated_rate) AS charge_sum
FROM fact_consumptions
WHERE charge_year IS NOT NULL
GROUP BY ALL
