-- uses: sector_years
SELECT
    y.*, p.charge_sum AS previous_sum,
    CASE WHEN p.charge_sum >= 0.005 THEN y.charge_sum / p.charge_sum END AS growth_factor,
    sum(y.charge_sum) OVER (PARTITION BY y.sector_id ORDER BY y.charge_year) AS running_sum
FROM sector_years y LEFT JOIN sector_years p ON p.sector_id = y.sector_id AND p.charge_year = y.charge_year::BIGINT - 1
