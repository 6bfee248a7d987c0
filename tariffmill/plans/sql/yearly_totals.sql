-- What each published year holds, in however many files.
SELECT
    charge_year, count(*) AS row_count, count(DISTINCT sector_name) AS sectors,
    sum(consumption) AS consumption_sum, sum(calculated_rate) AS charge_sum
FROM fact_consumptions LEFT JOIN dim_sectors USING (sector_id)
GROUP BY charge_year
