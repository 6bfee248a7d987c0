-- uses: explained
SELECT
    file_no, line_no, id, charge_year, sector_id, stratum, consumption, rate,
    CASE
        WHEN outcome = 'cap_ignored'
        THEN coalesce(round(TRY_CAST(cap_amount::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, cap_amount)
        ELSE calculated_rate
    END AS calculated_rate,
    outcome = 'cap_ignored' AS cap_restored
FROM explained
