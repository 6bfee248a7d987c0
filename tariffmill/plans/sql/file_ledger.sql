-- uses: charge_records
SELECT
    file_no, count(DISTINCT line_no) AS records, (records + 999) // 1000 AS batches,
    count(*) AS rows_charged, coalesce(sum(calculated_rate), 0) AS charge_sum,
    (sum(rows_charged) OVER run)::BIGINT AS running_rows, sum(charge_sum) OVER run AS running_sum
FROM charge_records
GROUP BY file_no
WINDOW run AS (ORDER BY file_no)
