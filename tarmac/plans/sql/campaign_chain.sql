-- Shared prefix (DuckDB): campaign rows of the used archives and their versions, raw and repaired.
WITH archives AS (
    SELECT DISTINCT snapshot_name, CAST(regexp_extract(snapshot_name, '_([0-9]{14})_REFERENCE', 1) AS BIGINT) AS ts
    FROM snapshot_lines WHERE regexp_full_match(snapshot_name, '^ADSERVER_[^_/]+_[0-9]{14}_REFERENCE\.tar\.gz$')
),
used AS (
    SELECT snapshot_name, strptime(CAST(ts AS VARCHAR), '%Y%m%d%H%M%S') AS snap_ts,
           row_number() OVER (ORDER BY ts) AS idx
    FROM archives a WHERE ts = (SELECT max(ts) FROM archives b WHERE b.ts // 1000000 = a.ts // 1000000)
),
camp AS (
    SELECT DISTINCT u.idx, TRY_CAST(f[1] AS BIGINT) AS campaign_id, f[2] AS campaign_name, f[3] AS insertion_order_cd,
           f[4] AS status,
           CASE WHEN f[5] = '' THEN NULL ELSE CAST(try_strptime(f[5], '%Y-%m-%d') AS DATE) END AS start_dt,
           CASE WHEN f[6] = '' THEN NULL ELSE CAST(try_strptime(f[6], '%Y-%m-%d') AS DATE) END AS end_dt
    FROM (SELECT snapshot_name, string_split(regexp_replace(line_txt, '\r$', ''), '|^') AS f
          FROM snapshot_lines WHERE member_name = 'Campaign.txt' AND line_no > 1) s
    JOIN used u USING (snapshot_name)
),
seq AS (
    SELECT *, lag(idx) OVER w AS prev_idx,
           (lag(campaign_name) OVER w IS NOT DISTINCT FROM campaign_name
            AND lag(insertion_order_cd) OVER w IS NOT DISTINCT FROM insertion_order_cd
            AND lag(status) OVER w IS NOT DISTINCT FROM status
            AND lag(start_dt) OVER w IS NOT DISTINCT FROM start_dt
            AND lag(end_dt) OVER w IS NOT DISTINCT FROM end_dt) AS same
    FROM camp WINDOW w AS (PARTITION BY campaign_id ORDER BY idx)
),
runs AS (
    SELECT *,
           sum(CASE WHEN prev_idx IS NOT NULL AND idx - prev_idx = 1 AND same THEN 0 ELSE 1 END)
               OVER (PARTITION BY campaign_id ORDER BY idx) AS raw_v,
           sum(CASE WHEN prev_idx IS NOT NULL AND idx - prev_idx <= 2 AND same THEN 0 ELSE 1 END)
               OVER (PARTITION BY campaign_id ORDER BY idx) AS rep_v
    FROM seq
),
raw_history AS (
    SELECT r.campaign_id, any_value(campaign_name) AS campaign_name, any_value(insertion_order_cd) AS insertion_order_cd,
           any_value(status) AS status, any_value(start_dt) AS start_dt, any_value(end_dt) AS end_dt,
           min(idx) AS first_idx, max(idx) AS last_idx
    FROM runs r GROUP BY campaign_id, raw_v
),
rep_history AS (
    SELECT r.campaign_id, any_value(campaign_name) AS campaign_name, any_value(insertion_order_cd) AS insertion_order_cd,
           any_value(status) AS status, any_value(start_dt) AS start_dt, any_value(end_dt) AS end_dt,
           min(idx) AS first_idx, max(idx) AS last_idx
    FROM runs r GROUP BY campaign_id, rep_v
),
history AS (
    SELECT h.campaign_id, h.campaign_name, h.insertion_order_cd, h.status, h.start_dt, h.end_dt,
           s.snap_ts AS effective_ts, coalesce(e.snap_ts, TIMESTAMP '9999-12-31 00:00:00') AS discontinue_ts, h.last_idx
    FROM raw_history h JOIN used s ON s.idx = h.first_idx LEFT JOIN used e ON e.idx = h.last_idx + 1
),
repaired AS (
    SELECT h.campaign_id, h.campaign_name, h.insertion_order_cd, h.status, h.start_dt, h.end_dt,
           s.snap_ts AS effective_ts, coalesce(e.snap_ts, TIMESTAMP '9999-12-31 00:00:00') AS discontinue_ts
    FROM rep_history h JOIN used s ON s.idx = h.first_idx LEFT JOIN used e ON e.idx = h.last_idx + 1
)
