-- For a dimension that has rows and so is not seeded.
-- uses: ingest_consumption_files as delivered, parsed_lines, screened, load_fact_database
SELECT
    (SELECT count(DISTINCT file_no) FROM inbox_lines) AS files,
    (SELECT count(reason) FROM parsed_lines) AS malformed_lines,
    (SELECT count(*) FROM delivered) AS records_read,
    (SELECT count(*) FROM screened) AS rows_charged,
    (SELECT count(*) FROM screened WHERE NOT is_loaded) AS rows_rejected,
    *
FROM load_fact_database
