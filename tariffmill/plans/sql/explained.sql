-- The priced rows with the rule that decided each.
-- uses: priced
SELECT
    *,
    CASE
        WHEN raw_charge IS NULL AND floor_amount IS NULL THEN 'no_charge'
        WHEN raw_charge IS NULL THEN 'floor_by_default'
        WHEN floor_amount IS NULL AND raw_charge > cap_amount THEN 'cap_ignored'
        WHEN floor_amount > raw_charge OR floor_amount > cap_amount THEN 'floored'
        WHEN raw_charge > cap_amount THEN 'capped'
        ELSE 'plain'
    END AS outcome
FROM priced
