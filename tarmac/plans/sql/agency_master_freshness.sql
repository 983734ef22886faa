-- Newest agency load date and OK/WARNING against 2026-02-12 minus 3 days (DuckDB).
SELECT max(CAST(timezone('UTC', record_load_ts) AS DATE)) AS newest_load_dt,
       CASE WHEN count(*) FILTER (WHERE CAST(timezone('UTC', record_load_ts) AS DATE) > DATE '2026-02-09') > 0 THEN 'OK' ELSE 'WARNING' END AS status
FROM agencies
