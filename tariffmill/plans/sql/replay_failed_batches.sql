-- uses: batched, load_atomic_batches
WITH offered AS (SELECT * FROM batched JOIN load_atomic_batches USING (file_no, batch_start)),
replayed AS (
    SELECT
        *,
        is_valid
        AND row_number() OVER (PARTITION BY id, is_valid ORDER BY file_no, line_no, rate, calculated_rate) = 1
        AND id NOT IN (SELECT id FROM offered WHERE outcome = 'committed') AS is_recovered
    FROM offered
    WHERE outcome <> 'committed'
)
SELECT
    file_no, batch_start,
    count(*) FILTER (is_recovered) AS rows_recovered, count(*) FILTER (NOT is_recovered) AS rows_rejected,
    coalesce(sum(calculated_rate) FILTER (is_recovered), 0) AS recovered_sum
FROM replayed
GROUP BY ALL
