-- The stored facts in the shape of delivered records.
SELECT id, charge_year AS anio, sector_name AS destino, stratum AS estrato, consumption AS consumo
FROM fact_consumptions LEFT JOIN dim_sectors USING (sector_id)
