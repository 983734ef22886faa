-- Agency rows at the latest load per pcc, ties kept, repeats collapsed (DuckDB).
SELECT DISTINCT * REPLACE (timezone('UTC', record_load_ts) AS record_load_ts) FROM agencies a
WHERE record_load_ts = (SELECT max(record_load_ts) FROM agencies b WHERE b.pcc = a.pcc)
