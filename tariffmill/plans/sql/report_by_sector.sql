SELECT
    sector_id, sector_name, count(id) AS row_count, avg(calculated_rate) AS charge_avg,
    sum(calculated_rate) AS charge_sum, min(calculated_rate) AS charge_min, max(calculated_rate) AS charge_max,
    sum(calculated_rate) / nullif((SELECT sum(calculated_rate) FROM fact_consumptions), 0) AS charge_share
FROM dim_sectors LEFT JOIN fact_consumptions USING (sector_id)
GROUP BY sector_id, sector_name
