-- uses: exactly_priced
WITH drifts AS (
    SELECT
        charge_year, sector_id,
        ((round(calculated_rate::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(30, 2) - exact_charge) * 100)::BIGINT AS drift
    FROM exactly_priced
    WHERE calculated_rate IS NOT NULL AND exact_charge IS NOT NULL
)
SELECT
    charge_year, sector_id, count(*) AS pairs, count(*) FILTER (drift <> 0) AS differing,
    sum(drift)::BIGINT AS net_cents, sum(abs(drift))::BIGINT AS gross_cents, max(abs(drift)) AS max_cents
FROM drifts
GROUP BY ALL
