-- Campaigns new, updated or deleted between the first two archives (DuckDB).
WITH c AS (
    SELECT snapshot_name, TRY_CAST(f[1] AS BIGINT) AS campaign_id, f[2] AS campaign_name, f[3] AS insertion_order_cd,
           f[4] AS status,
           CASE WHEN f[5] = '' THEN NULL ELSE CAST(try_strptime(f[5], '%Y-%m-%d') AS DATE) END AS start_dt,
           CASE WHEN f[6] = '' THEN NULL ELSE CAST(try_strptime(f[6], '%Y-%m-%d') AS DATE) END AS end_dt
    FROM (SELECT snapshot_name, string_split(regexp_replace(line_txt, '\r$', ''), '|^') AS f
          FROM snapshot_lines WHERE member_name = 'Campaign.txt' AND line_no > 1)
), o AS (SELECT * FROM c WHERE snapshot_name = 'ADSERVER_PRD_20260201043000_REFERENCE.tar.gz'),
n AS (SELECT * FROM c WHERE snapshot_name = 'ADSERVER_PRD_20260204041500_REFERENCE.tar.gz')
SELECT n.campaign_id, 'new' AS change_type, n.campaign_name, n.insertion_order_cd, n.status, n.start_dt, n.end_dt
FROM n WHERE n.campaign_id NOT IN (SELECT campaign_id FROM o)
UNION ALL
SELECT o.campaign_id, 'delete', o.campaign_name, o.insertion_order_cd, o.status, o.start_dt, o.end_dt
FROM o WHERE o.campaign_id NOT IN (SELECT campaign_id FROM n)
UNION ALL
SELECT n.campaign_id, 'update', n.campaign_name, n.insertion_order_cd, n.status, n.start_dt, n.end_dt
FROM n JOIN o ON o.campaign_id = n.campaign_id
WHERE n.campaign_name IS DISTINCT FROM o.campaign_name OR n.insertion_order_cd IS DISTINCT FROM o.insertion_order_cd
   OR n.status IS DISTINCT FROM o.status OR n.start_dt IS DISTINCT FROM o.start_dt OR n.end_dt IS DISTINCT FROM o.end_dt
