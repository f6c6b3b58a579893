-- The ingested table is the clean payments with their UTC date.
SELECT * FROM {{clean_payments}}
