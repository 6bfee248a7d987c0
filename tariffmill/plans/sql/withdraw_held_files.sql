-- uses: file_quality_gate, screened
WITH held AS (SELECT file_no FROM file_quality_gate WHERE verdict = 'hold'),
without_held AS (
    SELECT * FROM screened
    WHERE is_valid AND file_no NOT IN (FROM held)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no, line_no, rate, calculated_rate) = 1
)
SELECT
    id, removed.file_no, removed.calculated_rate AS old_charge,
    successor.file_no AS successor_file_no, successor.calculated_rate AS new_charge
FROM screened removed LEFT JOIN without_held successor USING (id)
WHERE removed.is_loaded AND removed.file_no IN (FROM held)
