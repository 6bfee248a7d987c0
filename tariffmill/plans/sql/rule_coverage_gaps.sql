-- uses: rule_matches
SELECT
    charge_year, category, stratum,
    list_count(tariffs) > 0 AS has_tariff, list_count(caps) > 0 AS has_cap, list_count(floors) > 0 AS has_floor,
    records, consumption_sum
FROM rule_matches
WHERE NOT has_tariff OR NOT has_floor
