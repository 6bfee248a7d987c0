-- The rules with their 32-bit and their decimal amounts.
-- uses: rule_texts
SELECT
    rule_kind, charge_year, category, stratum,
    CASE WHEN isfinite(TRY_CAST(number AS FLOAT)) THEN round(TRY_CAST(number AS FLOAT)::DOUBLE, 2)::FLOAT END AS amount,
    TRY_CAST(number AS DECIMAL(18, 2)) AS exact_amount
FROM rule_texts
