-- The stored facts that a database with the warehouse's constraints accepts.
SELECT * FROM fact_consumptions SEMI JOIN dim_sectors USING (sector_id) WHERE length(id) <= 255
