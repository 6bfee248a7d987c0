-- uses: exactly_priced
SELECT
    file_no, line_no, id, charge_year, sector_id, stratum,
    exact_consumption AS consumption, exact_rate AS rate, exact_charge AS calculated_rate
FROM exactly_priced
