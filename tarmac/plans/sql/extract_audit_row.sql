-- The audit row of the reseller extract (DuckDB).
{reseller_chain}
SELECT 'GLOBETRAX' AS reseller_name, 'PCC_IMPRESSIONS_20260211-0300' AS file_name,
       TIMESTAMP '2026-02-11 09:00:00' AS run_ts, count(*) AS row_count, coalesce(sum(impressions), 0) AS impressions
FROM imps
