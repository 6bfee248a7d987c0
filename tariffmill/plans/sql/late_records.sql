WITH first_arrivals AS (SELECT file_no, min(received_at) AS received_at FROM consumptions GROUP BY file_no),
flagged AS (
    SELECT
        *,
        EXISTS (FROM first_arrivals a WHERE a.file_no > c.file_no AND a.received_at < c.received_at) AS is_overtaken
    FROM consumptions c
)
SELECT
    anio AS charge_year, year(received_at)::INTEGER AS received_year, year(received_at) - anio AS years_late,
    count(*) AS records, count(DISTINCT file_no) AS files, sum(consumo) AS consumption_sum,
    count(*) FILTER (is_overtaken) AS overtaken
FROM flagged
GROUP BY ALL
