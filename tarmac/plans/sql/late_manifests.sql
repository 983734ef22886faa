-- Manifests for a day before 2026-02-08 delivered on or after 2026-02-08 (DuckDB).
{manifest_names}
SELECT object_name, member_id, feed, transaction_dt, stamp_ts,
       CAST(date_diff('day', transaction_dt, CAST(stamp_ts AS DATE)) AS INTEGER) AS lateness_days
FROM manifest
WHERE transaction_dt < DATE '2026-02-08' AND CAST(stamp_ts AS DATE) >= DATE '2026-02-08'
