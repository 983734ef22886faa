-- Repaired versions without those closed before 2026-03-01 (DuckDB).
{campaign_chain}
SELECT * FROM repaired WHERE discontinue_ts IS NULL OR discontinue_ts >= TIMESTAMP '2026-03-01 00:00:00'
