-- uses: rule_matches
SELECT
    charge_year, category, stratum, records,
    len(tariffs) AS tariff_matches, len(caps) AS cap_matches, len(floors) AS floor_matches,
    records * (greatest(tariff_matches, 1) * greatest(cap_matches, 1) * greatest(floor_matches, 1) - 1) AS extra_rows
FROM rule_matches
WHERE greatest(tariff_matches, cap_matches, floor_matches) > 1
