-- uses: screened
SELECT id, charge_year, sector_id, stratum, consumption, rate, calculated_rate FROM screened WHERE is_loaded
