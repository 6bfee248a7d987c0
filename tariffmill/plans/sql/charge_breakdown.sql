-- uses: explained
SELECT file_no, line_no, charge_year, category, rate, raw_charge, cap_amount, floor_amount, calculated_rate, outcome
FROM explained
