WITH laid_out AS (
    SELECT *, sum(round(100 * calculated_rate)::BIGINT) OVER (PARTITION BY charge_year ORDER BY id) AS running_cents
    FROM fact_consumptions
    WHERE round(100 * calculated_rate) >= 1
),
points AS (
    SELECT charge_year, ((2 * unnest(range(1, 201)) - 1) * max(running_cents) + 399) // 400 AS point
    FROM laid_out
    GROUP BY charge_year
)
SELECT id, f.charge_year, sector_id, calculated_rate, running_cents::BIGINT AS running_cents, count(*)::INTEGER AS hits
FROM points p ASOF JOIN laid_out f ON f.charge_year IS NOT DISTINCT FROM p.charge_year AND point <= running_cents
GROUP BY ALL
