WITH flagged AS (
    SELECT
        *,
        row_number() OVER sent = 1
        OR anio IS DISTINCT FROM lag(anio) OVER sent OR destino IS DISTINCT FROM lag(destino) OVER sent
        OR estrato IS DISTINCT FROM lag(estrato) OVER sent OR consumo IS DISTINCT FROM lag(consumo) OVER sent AS is_new
    FROM consumptions
    WHERE id IS NOT NULL
    WINDOW sent AS (PARTITION BY id ORDER BY file_no, line_no)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY file_no, line_no) AS version_no FROM flagged
),
versions AS (SELECT *, count(*) OVER (PARTITION BY id, version_no) AS times_sent FROM numbered QUALIFY is_new)
SELECT
    id, version_no, anio, destino, estrato, consumo, file_no, line_no, times_sent,
    lead(file_no) OVER (PARTITION BY id ORDER BY version_no) AS replaced_in_file, replaced_in_file IS NULL AS is_current
FROM versions
