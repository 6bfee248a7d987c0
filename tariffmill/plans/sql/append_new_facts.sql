-- uses: load_fact_table
SELECT *, 'stored' AS origin FROM fact_consumptions
UNION ALL
SELECT *, 'appended' FROM load_fact_table ANTI JOIN fact_consumptions USING (id)
