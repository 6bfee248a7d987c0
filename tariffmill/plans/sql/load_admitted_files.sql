-- uses: file_decisions, screened
WITH stored AS (
    SELECT * FROM screened
    WHERE is_valid AND file_no IN (SELECT file_no FROM file_decisions WHERE decision = 'load')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no, line_no, rate, calculated_rate) = 1
)
SELECT file_decisions.*, count(id) AS rows_stored, coalesce(sum(calculated_rate), 0) AS stored_sum
FROM file_decisions LEFT JOIN stored USING (file_no)
GROUP BY ALL
