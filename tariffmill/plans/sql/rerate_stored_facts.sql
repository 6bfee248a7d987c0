-- uses: facts_as_records as delivered, priced
WITH offers AS (
    SELECT * FROM priced
    WHERE rate IS NOT NULL AND calculated_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY rate, calculated_rate) = 1
)
SELECT
    id,
    CASE
        WHEN o.rate IS NULL THEN 'unratable'
        WHEN o.calculated_rate > f.calculated_rate THEN 'raised'
        WHEN o.calculated_rate < f.calculated_rate THEN 'lowered'
        ELSE 'same'
    END AS status,
    f.rate AS old_rate, coalesce(o.rate, f.rate) AS new_rate,
    f.calculated_rate AS old_charge, coalesce(o.calculated_rate, f.calculated_rate) AS new_charge,
    round(new_charge - old_charge, 2) AS adjustment
FROM fact_consumptions f LEFT JOIN offers o USING (id)
