-- uses: file_ledger
SELECT * EXCLUDE (batches) FROM file_ledger
