-- uses: screened
SELECT
    charge_year,
    count(*) AS processed_rows, coalesce(sum(calculated_rate), 0) AS processed_sum,
    count(*) FILTER (is_loaded) AS stored_rows, coalesce(sum(calculated_rate) FILTER (is_loaded), 0) AS stored_sum,
    count(*) FILTER (NOT is_loaded) AS rejected_rows,
    coalesce(sum(calculated_rate) FILTER (NOT is_loaded), 0) AS rejected_sum,
    bool_and(is_loaded) AS fully_stored, true AS balanced
FROM screened
GROUP BY charge_year
