-- Shared prefix (DuckDB): feed manifests parsed from their names, with the current flag.
WITH raw AS (
    SELECT object_name, content,
           regexp_extract(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-([0-9]{10})-([0-9]{14})\.json$', 1) AS feed,
           regexp_extract(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-([0-9]{10})-([0-9]{14})\.json$', 2) AS member_txt,
           regexp_extract(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-([0-9]{10})-([0-9]{14})\.json$', 3) AS hour_txt,
           regexp_extract(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-([0-9]{10})-([0-9]{14})\.json$', 4) AS stamp_txt
    FROM landing_files
    WHERE regexp_full_match(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-([0-9]{10})-([0-9]{14})\.json$')
),
manifest AS (
    SELECT object_name, content, feed, CAST(member_txt AS BIGINT) AS member_id,
           CAST(try_strptime(hour_txt, '%Y%m%d%H') AS DATE) AS transaction_dt,
           CAST(hour(try_strptime(hour_txt, '%Y%m%d%H')) AS INTEGER) AS transaction_hour,
           try_strptime(stamp_txt, '%Y%m%d%H%M%S') AS stamp_ts, hour_txt, stamp_txt
    FROM raw
    WHERE try_strptime(hour_txt, '%Y%m%d%H') IS NOT NULL AND try_strptime(stamp_txt, '%Y%m%d%H%M%S') IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN stamp_ts = max(stamp_ts) OVER (PARTITION BY feed, member_id, transaction_dt, transaction_hour)
                   THEN 'N' ELSE 'Y' END AS duplicate_manifest_ind
    FROM manifest
),
listed AS (
    SELECT f.object_name AS manifest_name, f.feed, f.member_id, f.transaction_dt, f.transaction_hour,
           f.duplicate_manifest_ind,
           regexp_replace(json_extract_string(f.content, '$.path'), '^/', '') || '/' || json_extract_string(e.value, '$.name') AS file_path
    FROM flagged f, json_each(CASE WHEN json_valid(f.content) THEN json_extract(f.content, '$.files') END) e
)
