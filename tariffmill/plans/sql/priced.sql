-- One row per record and combination of matching rules. Doubles are rounded on their shortest decimal form.
-- uses: delivered, typed_rules
WITH items AS (
    SELECT *, anio AS charge_year, trim(destino, ' ') AS category, estrato AS stratum, consumo AS consumption
    FROM delivered
),
matched AS (
    SELECT
        i.*,
        (SELECT min(sector_id) FROM dim_sectors WHERE sector_name = i.category) AS sector_id,
        t.amount::DOUBLE AS rate, c.amount::DOUBLE AS cap_amount, f.amount::DOUBLE AS floor_amount,
        t.exact_amount AS exact_rate, c.exact_amount AS exact_cap, f.exact_amount AS exact_floor,
        i.consumption * t.amount::DOUBLE / 100 AS share
    FROM items i
    LEFT JOIN (FROM typed_rules WHERE rule_kind = 'tariff') t
        ON lower(t.category) = lower(i.category) AND (i.category <> 'Residencial' OR t.stratum = i.stratum)
    LEFT JOIN (FROM typed_rules WHERE rule_kind = 'cap') c ON c.charge_year = i.charge_year AND c.category = i.category
    LEFT JOIN (FROM typed_rules WHERE rule_kind = 'floor') f ON f.charge_year = i.charge_year
),
bounded AS (
    SELECT
        *,
        coalesce(round(TRY_CAST(share::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, share) AS raw_charge,
        CASE
            WHEN floor_amount IS NULL THEN raw_charge
            WHEN raw_charge IS NULL THEN floor_amount
            ELSE greatest(least(raw_charge, cap_amount), floor_amount)
        END AS due
    FROM matched
)
SELECT *, coalesce(round(TRY_CAST(due::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, due) AS calculated_rate
FROM bounded
