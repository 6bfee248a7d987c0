SELECT
    charge_year, sector_id,
    row_number() OVER (
        PARTITION BY charge_year, sector_id ORDER BY calculated_rate DESC, consumption DESC NULLS LAST, id
    )::INTEGER AS place,
    id, consumption, calculated_rate
FROM fact_consumptions
QUALIFY place <= 20
