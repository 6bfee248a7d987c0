WITH sent AS (SELECT * FROM consumptions WHERE id IS NOT NULL),
firsts AS (SELECT * FROM sent QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no, line_no) = 1),
compared AS (
    SELECT
        s.file_no, f.file_no AS origin_file_no, s.consumo - f.consumo AS difference,
        s.anio IS DISTINCT FROM f.anio OR s.destino IS DISTINCT FROM f.destino
        OR s.estrato IS DISTINCT FROM f.estrato OR s.consumo IS DISTINCT FROM f.consumo AS differs
    FROM sent s JOIN firsts f ON f.id = s.id AND f.file_no < s.file_no
)
SELECT
    file_no, origin_file_no, count(*) FILTER (NOT differs) AS repeated_records,
    count(*) FILTER (differs) AS corrected_records, coalesce(sum(difference), 0) AS consumption_change
FROM compared
GROUP BY ALL
