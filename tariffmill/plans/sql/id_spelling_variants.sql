SELECT
    lower(trim(id, ' ' || chr(9) || chr(160))) AS plain_id, count(DISTINCT id) AS spellings, count(*) AS records,
    min(file_no) AS first_file_no, max(file_no) AS last_file_no
FROM consumptions
GROUP BY plain_id
HAVING spellings > 1
