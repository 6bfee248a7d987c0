-- uses: stream_fact_upsert
WITH winners AS (SELECT * EXCLUDE (file_no, line_no) FROM stream_fact_upsert)
SELECT
    w.*,
    CASE WHEN f.id IS NULL THEN 'inserted' WHEN w IS DISTINCT FROM f THEN 'updated' ELSE 'unchanged' END AS action
FROM winners w LEFT JOIN fact_consumptions f ON f.id = w.id
UNION ALL
SELECT *, 'unchanged' FROM fact_consumptions ANTI JOIN winners USING (id)
