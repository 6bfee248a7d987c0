WITH ranked AS (
    SELECT
        file_no, line_no, id, anio AS charge_year, trim(destino, ' ') AS category, estrato AS stratum, consumo,
        count(*) OVER peers AS n, row_number() OVER (peers ORDER BY consumo) AS i
    FROM consumptions
    WHERE consumo IS NOT NULL
    WINDOW peers AS (PARTITION BY anio, trim(destino, ' '), estrato)
),
fenced AS (
    SELECT
        * EXCLUDE (n, i),
        max(consumo) FILTER (i = (n + 3) // 4) OVER (PARTITION BY charge_year, category, stratum) AS q1,
        max(consumo) FILTER (i = (3 * n + 3) // 4) OVER (PARTITION BY charge_year, category, stratum) AS q3
    FROM ranked
    WHERE n >= 20
)
SELECT *, CASE WHEN consumo > q3 + 3 * (q3 - q1) THEN 'high' WHEN consumo < q1 - 3 * (q3 - q1) THEN 'low' END AS side
FROM fenced
WHERE side IS NOT NULL
