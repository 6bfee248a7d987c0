-- Every row of the rule sheets with typed keys and its amount as plain number text, null if it is no number.
WITH sheets AS (
    SELECT
        'tariff' AS rule_kind, NULL AS anio, trim(destino, ' ') AS category, estrato, replace(tarifa, '%', '') AS cell
    FROM tariff_rates
    UNION ALL
    SELECT 'cap', anio, destino, NULL, replace(replace(maximo, '"', ''), '.', '') FROM charge_caps
    UNION ALL
    SELECT 'floor', anio, NULL, NULL, replace(replace(minimo, '"', ''), '.', '') FROM charge_floors
)
SELECT
    rule_kind,
    CASE WHEN regexp_full_match(anio, ' *[+-]?\d+ *') THEN TRY_CAST(anio AS INTEGER) END AS charge_year,
    category,
    CASE WHEN regexp_full_match(estrato, ' *[+-]?\d+ *') THEN TRY_CAST(estrato AS INTEGER) END AS stratum,
    CASE
        WHEN regexp_full_match(replace(cell, ',', '.'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN trim(replace(cell, ',', '.'), ' ')
    END AS number
FROM sheets
