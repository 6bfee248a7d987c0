-- uses: orphan_categories, typed_rules, priced, load_fact_table
WITH added AS (
    SELECT
        category,
        (SELECT coalesce(max(sector_id), 0) FROM dim_sectors) + row_number() OVER (ORDER BY category) AS new_sector_id
    FROM orphan_categories
    WHERE suggested_sector_id IS NULL AND length(category) BETWEEN 1 AND 255
        AND category IN (SELECT category FROM typed_rules WHERE rule_kind = 'tariff' AND amount IS NOT NULL)
)
SELECT id, charge_year, new_sector_id AS sector_id, stratum, consumption, rate, calculated_rate, category AS sector_name
FROM priced JOIN added USING (category) ANTI JOIN load_fact_table USING (id)
WHERE length(id) <= 255 AND rate IS NOT NULL AND calculated_rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no, line_no, rate, calculated_rate) = 1
