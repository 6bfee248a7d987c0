-- uses: ingest_consumption_files as delivered, charge_records
SELECT * FROM charge_records
