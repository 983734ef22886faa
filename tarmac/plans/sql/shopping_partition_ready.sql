-- Per shopping table and day: day and hour 23 arrived (DuckDB).
WITH days AS (SELECT CAST(d AS DATE) AS shop_dt FROM range(DATE '2026-02-01', DATE '2026-02-11', INTERVAL 1 DAY) t(d)),
t AS (
    SELECT 'shop_requests' AS table_name, timezone('UTC', shop_dttm) AS shop_dttm FROM shop_requests
    UNION ALL SELECT 'shop_responses', timezone('UTC', shop_dttm) FROM shop_responses
)
SELECT n.table_name, d.shop_dt,
       EXISTS (SELECT 1 FROM t WHERE t.table_name = n.table_name AND CAST(t.shop_dttm AS DATE) = d.shop_dt) AS day_ready,
       EXISTS (SELECT 1 FROM t WHERE t.table_name = n.table_name AND CAST(t.shop_dttm AS DATE) = d.shop_dt
               AND hour(t.shop_dttm) = 23) AS hour23_ready
FROM days d, (VALUES ('shop_requests'), ('shop_responses')) n(table_name)
