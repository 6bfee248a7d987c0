SELECT DISTINCT id, anio, destino, estrato, consumo FROM consumptions WHERE id IS NOT NULL
UNION ALL
SELECT id, anio, destino, estrato, consumo FROM consumptions WHERE id IS NULL
