-- Feed hours of 2026-02-09 without any manifest, per member seen that day (DuckDB).
{manifest_names}
, members AS (SELECT DISTINCT member_id FROM manifest WHERE transaction_dt = DATE '2026-02-09'),
grid AS (
    SELECT m.member_id, f.feed, CAST(h.hour AS INTEGER) AS transaction_hour
    FROM members m, (VALUES ('standard_feed'), ('auction_kv_labels_feed')) f(feed), range(24) h(hour)
)
SELECT g.* FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM manifest m WHERE m.member_id = g.member_id AND m.feed = g.feed
                  AND m.transaction_dt = DATE '2026-02-09' AND m.transaction_hour = g.transaction_hour)
