-- uses: batched
SELECT
    file_no, batch_start, batch_start + 1000 AS batch_end, count(DISTINCT line_no) AS records,
    count(*) AS rows_charged, coalesce(sum(calculated_rate), 0) AS charge_sum,
    (sum(rows_charged) OVER run)::BIGINT AS running_rows, sum(charge_sum) OVER run AS running_sum
FROM batched
GROUP BY file_no, batch_start
WINDOW run AS (ORDER BY file_no, batch_start)
