-- Versions closed at a used archive, without successor, back unchanged in the next archive (DuckDB).
{campaign_chain}
SELECT h.campaign_id, h.campaign_name, h.insertion_order_cd, h.status, h.start_dt, h.end_dt, h.effective_ts, h.discontinue_ts
FROM history h
WHERE h.discontinue_ts IN (SELECT snap_ts FROM used)
  AND NOT EXISTS (SELECT 1 FROM history n WHERE n.campaign_id = h.campaign_id AND n.effective_ts = h.discontinue_ts)
  AND EXISTS (SELECT 1 FROM camp c WHERE c.idx = h.last_idx + 2 AND c.campaign_id = h.campaign_id
              AND c.campaign_name IS NOT DISTINCT FROM h.campaign_name
              AND c.insertion_order_cd IS NOT DISTINCT FROM h.insertion_order_cd
              AND c.status IS NOT DISTINCT FROM h.status AND c.start_dt IS NOT DISTINCT FROM h.start_dt
              AND c.end_dt IS NOT DISTINCT FROM h.end_dt)
