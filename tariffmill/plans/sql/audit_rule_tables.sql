-- uses: typed_rules
WITH keyed AS (
    SELECT
        rule_kind, charge_year, amount,
        CASE WHEN rule_kind = 'tariff' THEN lower(category) ELSE category END AS category,
        CASE WHEN lower(category) = 'residencial' THEN stratum END AS stratum
    FROM typed_rules
),
floors AS (SELECT * FROM typed_rules WHERE rule_kind = 'floor' AND amount IS NOT NULL),
findings AS (
    SELECT *, 'repeated_key' AS problem FROM keyed
    QUALIFY count(*) OVER (PARTITION BY rule_kind, charge_year, category, stratum) > 1
    UNION ALL
    SELECT *, 'unreadable_amount' FROM keyed WHERE amount IS NULL
    UNION ALL
    SELECT *, 'missing_key' FROM keyed
    WHERE rule_kind IN ('cap', 'floor') AND charge_year IS NULL
        OR rule_kind IN ('tariff', 'cap') AND category IS NULL
        OR rule_kind = 'tariff' AND category = 'residencial' AND stratum IS NULL
    UNION ALL
    SELECT *, 'unknown_category' FROM keyed k
    WHERE category IS NOT NULL AND NOT EXISTS (
        FROM dim_sectors
        WHERE k.category = CASE WHEN k.rule_kind = 'tariff' THEN lower(sector_name) ELSE sector_name END
    )
    UNION ALL
    SELECT *, 'cap_below_floor' FROM keyed k
    WHERE rule_kind = 'cap' AND EXISTS (FROM floors f WHERE f.charge_year = k.charge_year AND k.amount < f.amount)
    UNION ALL
    SELECT *, 'cap_without_floor' FROM keyed ANTI JOIN floors USING (charge_year)
    WHERE rule_kind = 'cap' AND charge_year IS NOT NULL AND amount IS NOT NULL
)
SELECT rule_kind, charge_year, category, stratum, problem, count(*) AS rule_rows FROM findings GROUP BY ALL
