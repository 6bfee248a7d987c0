-- uses: sector_years
WITH fitted AS (
    SELECT
        sector_id, count(*) AS years_used,
        (SELECT max(charge_year)::BIGINT + 1 FROM fact_consumptions) AS forecast_year,
        CASE WHEN count(*) > 1 THEN regr_slope(charge_sum, charge_year) END AS yearly_change,
        regr_intercept(charge_sum, charge_year) AS intercept
    FROM sector_years
    GROUP BY sector_id
)
SELECT * EXCLUDE (intercept), intercept + yearly_change * forecast_year AS forecast_sum FROM fitted
