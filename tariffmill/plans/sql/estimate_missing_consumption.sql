WITH training AS (
    SELECT
        sector_id, stratum, charge_year, ln(consumption) AS level,
        charge_year - avg(charge_year) OVER peers AS year_deviation,
        ln(consumption) - avg(ln(consumption)) OVER peers AS level_deviation
    FROM fact_consumptions
    WHERE consumption > 0 AND charge_year IS NOT NULL
    WINDOW peers AS (PARTITION BY sector_id, stratum)
),
levels AS (
    SELECT
        sector_id, stratum, count(*) AS n, avg(charge_year) AS mean_year, avg(level) AS mean_level,
        (
            SELECT coalesce(sum(year_deviation * level_deviation) / nullif(sum(year_deviation * year_deviation), 0), 0)
            FROM training
        ) AS slope
    FROM training
    GROUP BY sector_id, stratum
),
estimates AS (
    SELECT f.*, n, exp(mean_level + slope * (charge_year - mean_year)) AS estimate
    FROM fact_consumptions f
    LEFT JOIN levels l ON l.sector_id = f.sector_id AND l.stratum IS NOT DISTINCT FROM f.stratum
    WHERE consumption IS NULL
)
SELECT
    id, charge_year, sector_id, stratum, coalesce(n, 0) AS training_rows,
    CASE WHEN isfinite(estimate) THEN estimate END AS estimated_consumption
FROM estimates
