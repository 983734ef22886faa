-- Campaign versions over the used archives, without repair (DuckDB).
{campaign_chain}
SELECT campaign_id, campaign_name, insertion_order_cd, status, start_dt, end_dt, effective_ts, discontinue_ts FROM history
