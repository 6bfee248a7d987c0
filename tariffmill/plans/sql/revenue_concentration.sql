WITH ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY charge_year) AS n,
        row_number() OVER (PARTITION BY charge_year ORDER BY consumption, id) AS i
    FROM fact_consumptions
    WHERE charge_year IS NOT NULL AND consumption IS NOT NULL
),
tenths AS (
    SELECT
        charge_year, ((10 * i + n - 1) // n)::INTEGER AS decile, count(*) AS row_count,
        min(consumption) AS consumption_min, max(consumption) AS consumption_max, sum(calculated_rate) AS charge_sum,
        sum(charge_sum) OVER (PARTITION BY charge_year) AS year_sum,
        CASE WHEN year_sum >= 0.005 THEN charge_sum / year_sum END AS charge_share
    FROM ranked
    GROUP BY charge_year, decile
)
SELECT * EXCLUDE (year_sum), sum(charge_share) OVER (PARTITION BY charge_year ORDER BY decile) AS cumulative_share
FROM tenths
