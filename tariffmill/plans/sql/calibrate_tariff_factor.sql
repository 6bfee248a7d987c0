-- Finds each year's factor by bisection. The first step tries the highest factor.
-- uses: priced
WITH RECURSIVE payers AS MATERIALIZED (
    SELECT charge_year, raw_charge, floor_amount, CASE WHEN floor_amount IS NOT NULL THEN cap_amount END AS cap_amount
    FROM priced
    WHERE charge_year IS NOT NULL AND raw_charge >= 0
),
years AS MATERIALIZED (
    SELECT
        charge_year, count(*) AS row_count, sum(greatest(least(raw_charge, cap_amount), floor_amount)) AS base_revenue,
        1.05 * base_revenue AS target_revenue
    FROM payers
    GROUP BY charge_year
),
search AS (
    SELECT charge_year, target_revenue, 0 AS step, 1::DOUBLE AS low, 19::DOUBLE AS high FROM years
    UNION ALL
    SELECT charge_year, target_revenue, step + 1, if(reaches, low, middle), if(reaches, middle, high)
    FROM (
        SELECT
            charge_year, target_revenue, step, low, high, (low + high) / 2 AS middle,
            sum(greatest(least((low + high) / 2 * raw_charge, cap_amount), floor_amount)) >= target_revenue AS reaches
        FROM search JOIN payers USING (charge_year)
        WHERE step < 45
        GROUP BY charge_year, target_revenue, step, low, high
    )
)
SELECT y.*, CASE WHEN base_revenue >= y.target_revenue THEN 1 WHEN high <= 10 THEN high END AS factor
FROM years y JOIN search USING (charge_year)
WHERE step = 45
