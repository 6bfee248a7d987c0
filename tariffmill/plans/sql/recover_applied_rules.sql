WITH facts AS (
    SELECT *, calculated_rate - (consumption * rate) / 100 AS gap
    FROM fact_consumptions LEFT JOIN dim_sectors USING (sector_id)
),
evidence (rule_kind, charge_year, sector_id, stratum, value) AS (
    SELECT 'tariff', NULL, sector_id, CASE WHEN sector_name = 'Residencial' THEN stratum END, rate FROM facts
    UNION ALL
    SELECT 'cap', charge_year, sector_id, NULL, calculated_rate FROM facts WHERE charge_year IS NOT NULL AND gap < -0.01
    UNION ALL
    SELECT 'floor', charge_year, NULL, NULL, calculated_rate
    FROM facts
    WHERE charge_year IS NOT NULL AND (gap > 0.01 OR consumption IS NULL)
)
SELECT
    rule_kind, charge_year, sector_id, stratum, first(value ORDER BY votes DESC, value) AS amount,
    sum(votes)::BIGINT AS evidence_facts, max(votes) AS agreeing_facts, min(value) AS amount_min, max(value) AS amount_max
FROM (SELECT *, count(*) AS votes FROM evidence GROUP BY ALL)
GROUP BY ALL
