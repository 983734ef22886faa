-- Sites that each campaign is booked on against those that delivered it (DuckDB).
{current_feed_rows}
, newest AS (SELECT max_by(snapshot_name, regexp_extract(snapshot_name, '_([0-9]{14})_', 1)) AS name FROM snapshot_lines)
, fields AS (
  SELECT string_split(regexp_replace(line_txt, '\r$', ''), '|^') AS f FROM snapshot_lines, newest
  WHERE snapshot_name = name AND member_name = 'CampaignSite.txt' AND line_no > 1
), booked AS (SELECT DISTINCT try_cast(f[1] AS BIGINT) AS campaign_id, f[2] AS site_cd FROM fields)
, delivered AS (
  SELECT campaign_id, site_cd, sum(impressions) AS impressions, sum(clicks) AS clicks FROM fact GROUP BY ALL
)
SELECT coalesce(b.campaign_id, d.campaign_id) AS campaign_id, coalesce(b.site_cd, d.site_cd) AS site_cd,
       CASE WHEN d.impressions IS NULL THEN 'undelivered' WHEN b.campaign_id IS NULL THEN 'unbooked' ELSE 'delivered' END AS status,
       coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks
FROM booked b FULL JOIN delivered d ON b.campaign_id = d.campaign_id AND b.site_cd = d.site_cd
