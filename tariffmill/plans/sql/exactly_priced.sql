-- The priced rows with their charge in decimal money.
-- uses: priced
SELECT
    *,
    TRY_CAST(round(TRY_CAST(consumption::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2)) AS exact_consumption,
    TRY_CAST(round(exact_consumption::DECIMAL(19, 2) * exact_rate * 0.01, 2) AS DECIMAL(18, 2)) AS exact_raw,
    CASE
        WHEN exact_floor IS NULL THEN exact_raw
        WHEN exact_raw IS NULL THEN exact_floor
        ELSE greatest(least(exact_raw, exact_cap), exact_floor)
    END AS exact_charge
FROM priced
