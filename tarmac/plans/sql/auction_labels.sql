-- Current key/value labels pivoted per auction and label day (DuckDB).
{current_feed_rows}
SELECT auction_id_64, transaction_dt_kv, host_cd, pcc, pdt_raw,
       CASE WHEN regexp_full_match(pdt_raw, '[0-9]{8}') THEN CAST(try_strptime(pdt_raw, '%Y%m%d') AS DATE) END
           AS segment_start_dt,
       kv_ecy_start_city_value, kv_aac_end_city_value
FROM labels
