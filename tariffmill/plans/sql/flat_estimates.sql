WITH tallies AS (SELECT consumo, count(*) AS records FROM consumptions WHERE consumo IS NOT NULL GROUP BY consumo)
SELECT *, coalesce((sum(records) OVER band - records) / nullif(count(*) OVER band - 1, 0), 1) AS usual_records
FROM tallies
WINDOW band AS (PARTITION BY (sign(consumo) * floor(ln(1 + abs(consumo)) * 128))::INTEGER)
QUALIFY records >= 10 AND records >= 8 * usual_records
