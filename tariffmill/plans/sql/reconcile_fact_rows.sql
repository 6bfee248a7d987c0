-- uses: load_fact_table
WITH paired AS (
    SELECT
        coalesce(e.id, s.id) AS id, e.calculated_rate AS expected_charge, s.calculated_rate AS stored_charge,
        concat_ws(
            ',',
            CASE WHEN e.charge_year IS DISTINCT FROM s.charge_year THEN 'charge_year' END,
            CASE WHEN e.sector_id IS DISTINCT FROM s.sector_id THEN 'sector_id' END,
            CASE WHEN e.stratum IS DISTINCT FROM s.stratum THEN 'stratum' END,
            CASE WHEN e.consumption IS DISTINCT FROM s.consumption THEN 'consumption' END,
            CASE WHEN e.rate IS DISTINCT FROM s.rate THEN 'rate' END,
            CASE WHEN e.calculated_rate IS DISTINCT FROM s.calculated_rate THEN 'calculated_rate' END
        ) AS differences
    FROM load_fact_table e FULL JOIN fact_consumptions s ON e.id = s.id
)
SELECT
    id,
    CASE
        WHEN stored_charge IS NULL THEN 'not_stored'
        WHEN expected_charge IS NULL THEN 'not_expected'
        WHEN split_part(differences, ',', 1) IN ('rate', 'calculated_rate') THEN 'charge_differs'
        ELSE 'record_differs'
    END AS status,
    CASE WHEN status LIKE '%differs' THEN differences END AS differing_columns,
    expected_charge, stored_charge
FROM paired
WHERE differences <> ''
