WITH contents AS (
    SELECT file_no, count(*) AS records, list_sort(list((id, anio, destino, estrato, consumo + 0))) AS content
    FROM consumptions
    GROUP BY file_no
)
SELECT
    file_no, records, min(file_no) OVER (PARTITION BY content) AS original_file_no,
    original_file_no <> file_no AS is_resend
FROM contents
