-- The records to be charged.
SELECT * FROM consumptions
