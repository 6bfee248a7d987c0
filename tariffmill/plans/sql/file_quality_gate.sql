-- uses: screened
WITH judged AS (
    SELECT
        file_no,
        count(*) > 1 OR NOT bool_and(is_valid) OR line_no > min(line_no) OVER (PARTITION BY file_no, id) AS is_bad
    FROM screened
    GROUP BY file_no, line_no, id
)
SELECT
    file_no, count(*) AS records, count(*) FILTER (is_bad) AS bad_records, bad_records / records AS bad_share,
    CASE WHEN bad_records * 100 > records * 5 THEN 'hold' ELSE 'accept' END AS verdict
FROM judged
GROUP BY file_no
