-- uses: priced
SELECT file_no, line_no, id, charge_year, sector_id, stratum, consumption, rate, calculated_rate FROM priced
