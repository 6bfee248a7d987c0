-- uses: typed_rules
WITH loose_rules AS (SELECT *, lower(trim(category, ' ' || chr(9) || chr(160))) AS name FROM typed_rules),
loose_sectors AS (SELECT *, lower(trim(sector_name, ' ' || chr(9) || chr(160))) AS name FROM dim_sectors),
items AS (SELECT *, lower(trim(destino, ' ' || chr(9) || chr(160))) AS name FROM consumptions),
matched AS (
    SELECT
        *,
        (SELECT min(sector_id) FROM loose_sectors s WHERE s.name = i.name) AS sector_id,
        (
            SELECT min(amount)::DOUBLE FROM loose_rules r
            WHERE rule_kind = 'tariff' AND r.name = i.name AND (i.name <> 'residencial' OR stratum = i.estrato)
        ) AS rate,
        (
            SELECT min(amount)::DOUBLE FROM loose_rules r
            WHERE rule_kind = 'cap' AND r.name = i.name AND charge_year = i.anio
        ) AS cap_amount,
        (SELECT min(amount)::DOUBLE FROM loose_rules WHERE rule_kind = 'floor' AND charge_year = i.anio) AS floor_amount
    FROM items i
),
bounded AS (
    SELECT
        *,
        consumo * rate / 100 AS share,
        coalesce(round(TRY_CAST(share::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, share) AS raw_charge,
        CASE
            WHEN floor_amount IS NULL THEN raw_charge
            WHEN raw_charge IS NULL THEN floor_amount
            ELSE greatest(least(raw_charge, cap_amount), floor_amount)
        END AS due
    FROM matched
)
SELECT
    file_no, line_no, id, anio AS charge_year, sector_id, estrato AS stratum, consumo AS consumption, rate,
    coalesce(round(TRY_CAST(due::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, due) AS calculated_rate
FROM bounded
