-- uses: typed_rules
SELECT * EXCLUDE (exact_amount) FROM typed_rules
