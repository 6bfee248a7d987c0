SELECT
    id, count(*) AS occurrences, count(DISTINCT file_no) AS files,
    count(DISTINCT (anio, destino, estrato, consumo)) AS variants,
    min(file_no) AS first_file_no, max(file_no) AS last_file_no
FROM consumptions
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
