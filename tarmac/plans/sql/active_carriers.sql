-- Carriers subscribed on 2026-02-06 per extract kind (DuckDB).
SELECT carrier_cd, 'request' AS kind FROM carrier_config
WHERE DATE '2026-02-06' BETWEEN send_data_start_dt AND send_data_end_dt AND request_extract_ind
UNION ALL
SELECT carrier_cd, 'response' FROM carrier_config
WHERE DATE '2026-02-06' BETWEEN send_data_start_dt AND send_data_end_dt AND response_extract_ind
