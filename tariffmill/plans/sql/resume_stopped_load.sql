-- uses: batched
SELECT
    file_no, batch_start, count(*) FILTER (is_loaded) AS rows_loaded, count(*) FILTER (NOT is_loaded) AS rows_rejected,
    coalesce(sum(calculated_rate) FILTER (is_loaded), 0) AS loaded_sum
FROM batched
GROUP BY ALL
