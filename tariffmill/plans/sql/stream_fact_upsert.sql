-- uses: screened
SELECT id, charge_year, sector_id, stratum, consumption, rate, calculated_rate, file_no, line_no
FROM screened
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no DESC, line_no DESC, rate, calculated_rate) = 1
