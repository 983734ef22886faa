-- Control totals per member and day from the daily reports (DuckDB).
WITH members AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-', 2) AS BIGINT) AS member_id
    FROM landing_files WHERE regexp_matches(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-')
),
days AS (SELECT CAST(d AS DATE) AS transaction_dt FROM range(DATE '2026-02-01', DATE '2026-02-11', INTERVAL 1 DAY) t(d)),
reports AS (
    SELECT CAST(regexp_extract(object_name, '^reports/delivery_totals_([0-9]+)_([0-9]{8})\.csv$', 1) AS BIGINT) AS member_id,
           CAST(strptime(regexp_extract(object_name, '^reports/delivery_totals_([0-9]+)_([0-9]{8})\.csv$', 2), '%Y%m%d') AS DATE) AS report_dt,
           coalesce(content, '') AS content
    FROM landing_files WHERE regexp_full_match(object_name, '^reports/delivery_totals_([0-9]+)_([0-9]{8})\.csv$')
),
lines AS (
    SELECT member_id, report_dt, string_split(trim(line), ',') AS f
    FROM reports, unnest(string_split(content, chr(10))) u(line)
)
SELECT m.member_id, d.transaction_dt,
       coalesce((SELECT sum(TRY_CAST(trim(f[2]) AS BIGINT)) FROM lines l WHERE l.member_id = m.member_id
                 AND l.report_dt = d.transaction_dt AND TRY_CAST(trim(f[1]) AS DATE) = d.transaction_dt), 0) AS imps,
       coalesce((SELECT sum(TRY_CAST(trim(f[3]) AS BIGINT)) FROM lines l WHERE l.member_id = m.member_id
                 AND l.report_dt = d.transaction_dt AND TRY_CAST(trim(f[1]) AS DATE) = d.transaction_dt), 0) AS clicks,
       EXISTS (SELECT 1 FROM reports r WHERE r.member_id = m.member_id AND r.report_dt = d.transaction_dt) AS has_report
FROM members m, days d
