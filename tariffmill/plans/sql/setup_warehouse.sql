WITH seeds(sector_id, sector_name) AS (
    VALUES (1, 'Comercial'), (2, 'Industrial'), (3, 'Oficial'), (4, 'Especial'), (5, 'Otros'), (6, 'Residencial')
)
SELECT 'existing' AS warehouse, sector_id, sector_name, 0::BIGINT AS fact_rows FROM dim_sectors
UNION ALL
SELECT 'existing', *, 0 FROM seeds WHERE NOT EXISTS (FROM dim_sectors)
UNION ALL
SELECT 'fresh', *, 0 FROM seeds
