SELECT
    charge_year, stratum,
    count(*) AS row_count, sum(consumption) AS consumption_sum, sum(calculated_rate) AS charge_sum,
    sum(rate * consumption) / consumption_sum AS nominal_rate, 100 * charge_sum / consumption_sum AS effective_rate,
    median(100 * calculated_rate / consumption) AS median_rate
FROM fact_consumptions JOIN dim_sectors USING (sector_id)
WHERE sector_name = 'Residencial' AND consumption > 0
GROUP BY charge_year, stratum
