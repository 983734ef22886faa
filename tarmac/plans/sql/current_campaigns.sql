-- Open versions of the repaired history (DuckDB).
{campaign_chain}
SELECT campaign_id, campaign_name, insertion_order_cd, status, effective_ts,
       '9999-12-31 00:00:00' AS discontinue_ts, true AS is_current
FROM repaired WHERE CAST(discontinue_ts AS DATE) = DATE '9999-12-31'
