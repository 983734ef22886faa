-- Current manifests per feed on 2026-02-09 per member, with ok/error (DuckDB).
{manifest_names}
SELECT member_id,
       count(*) FILTER (WHERE duplicate_manifest_ind = 'N' AND feed = 'standard_feed') AS std_manifests,
       count(*) FILTER (WHERE duplicate_manifest_ind = 'N' AND feed = 'auction_kv_labels_feed') AS kv_manifests,
       CASE WHEN count(*) FILTER (WHERE duplicate_manifest_ind = 'N' AND feed = 'standard_feed') > 0
             AND count(*) FILTER (WHERE duplicate_manifest_ind = 'N' AND feed = 'auction_kv_labels_feed') > 0
            THEN 'ok' ELSE 'error' END AS status
FROM flagged WHERE transaction_dt = DATE '2026-02-09' GROUP BY member_id
