WITH RECURSIVE holders AS (
    SELECT DISTINCT file_no, min(file_no) OVER (PARTITION BY id) AS other FROM consumptions WHERE id IS NOT NULL
),
links AS MATERIALIZED (SELECT file_no, other FROM holders UNION SELECT other, file_no FROM holders),
files AS (SELECT file_no, count(*) AS records FROM consumptions GROUP BY file_no),
reach AS (
    SELECT file_no AS origin, file_no FROM files
    UNION
    SELECT origin, other FROM reach JOIN links USING (file_no) WHERE other > origin
),
grouped AS (SELECT file_no, min(origin) AS group_file_no FROM reach GROUP BY file_no)
SELECT
    file_no, group_file_no, count(*) OVER together AS group_files, (sum(records) OVER together)::BIGINT AS group_records
FROM grouped JOIN files USING (file_no)
WINDOW together AS (PARTITION BY group_file_no)
