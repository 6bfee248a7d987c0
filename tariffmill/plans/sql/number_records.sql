WITH indexed AS (
    SELECT
        file_no, line_no, id,
        row_number() OVER (PARTITION BY file_no ORDER BY line_no) AS file_index,
        row_number() OVER (ORDER BY file_no, line_no) AS run_index,
        (file_index - 1) // 1000 * 1000 AS batch_start
    FROM consumptions
)
SELECT *, dense_rank() OVER (ORDER BY file_no, batch_start) AS run_batch FROM indexed
