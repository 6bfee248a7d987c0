WITH years AS (
    SELECT
        sector_id, charge_year, count(*) AS facts, avg(consumption) AS usage,
        sum(calculated_rate) / sum(consumption) AS price, sum(calculated_rate) AS charge_sum
    FROM fact_consumptions
    WHERE consumption > 0
    GROUP BY ALL
)
SELECT
    y.sector_id, y.charge_year, p.charge_sum AS previous_sum,
    (y.facts - p.facts) * p.usage * p.price AS volume_change,
    y.facts * (y.usage - p.usage) * p.price AS usage_change,
    y.facts * y.usage * (y.price - p.price) AS price_change,
    y.charge_sum
FROM years y JOIN years p ON p.sector_id = y.sector_id AND p.charge_year = y.charge_year::BIGINT - 1
