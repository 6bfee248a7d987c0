-- uses: screened
SELECT * EXCLUDE (faults, is_valid, is_loaded), CASE WHEN is_valid THEN 'repeated_id' ELSE faults END AS reasons
FROM screened
WHERE NOT is_loaded
