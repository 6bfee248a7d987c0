-- uses: explained
SELECT
    charge_year, sector_id, outcome, count(*) AS row_count,
    coalesce(sum(raw_charge), 0) AS raw_sum, coalesce(sum(calculated_rate), 0) AS charge_sum,
    sum(coalesce(calculated_rate, 0) - coalesce(raw_charge, 0)) AS effect_sum
FROM explained
GROUP BY ALL
