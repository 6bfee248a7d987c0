-- uses: priced
SELECT
    received_at::DATE AS received_day, count(*) AS rows_charged,
    count(*) FILTER (id IS NULL OR length(id) > 255 OR sector_id IS NULL OR rate IS NULL OR calculated_rate IS NULL)
        AS invalid_rows,
    count(*) FILTER (charge_year < year(received_at)) AS prior_year_rows,
    coalesce(sum(calculated_rate), 0) AS charge_sum
FROM priced
GROUP BY ALL
