-- Each delivered year, category and stratum with the amounts of all rules that it matches.
-- uses: typed_rules
WITH peers AS (
    SELECT
        anio AS charge_year, trim(destino, ' ') AS category, estrato AS stratum,
        count(*) AS records, sum(consumo) AS consumption_sum
    FROM consumptions
    GROUP BY ALL
)
SELECT
    *,
    ARRAY(
        SELECT amount FROM typed_rules r
        WHERE rule_kind = 'tariff' AND lower(r.category) = lower(p.category)
            AND (p.category <> 'Residencial' OR r.stratum = p.stratum)
    ) AS tariffs,
    ARRAY(
        SELECT amount FROM typed_rules r
        WHERE rule_kind = 'cap' AND r.charge_year = p.charge_year AND r.category = p.category
    ) AS caps,
    ARRAY(SELECT amount FROM typed_rules r WHERE rule_kind = 'floor' AND r.charge_year = p.charge_year) AS floors
FROM peers p
