-- Typed Campaign rows of every archive (DuckDB).
WITH l AS (
    SELECT snapshot_name, string_split(regexp_replace(line_txt, '\r$', ''), '|^') AS f
    FROM snapshot_lines WHERE member_name = 'Campaign.txt' AND line_no > 1
)
SELECT snapshot_name, TRY_CAST(f[1] AS BIGINT) AS campaign_id, f[2] AS campaign_name, f[3] AS insertion_order_cd,
       f[4] AS status,
       CASE WHEN f[5] = '' THEN NULL ELSE CAST(try_strptime(f[5], '%Y-%m-%d') AS DATE) END AS start_dt,
       CASE WHEN f[6] = '' THEN NULL ELSE CAST(try_strptime(f[6], '%Y-%m-%d') AS DATE) END AS end_dt
FROM l
