-- Shared prefix (DuckDB): current orders and campaigns of reseller GLOBETRAX from the newest used archive,
-- joined to the coded fact of 2026-02-09 and the latest agency rows.
{current_feed_rows}
, action AS (
    SELECT c.*, CASE WHEN c.page_cd IS NULL THEN NULL ELSE coalesce(m.action_cd, 'OTH') END AS action_cd
    FROM coded c LEFT JOIN page_action_map m ON m.page_cd = c.page_cd
),
archives AS (
    SELECT DISTINCT snapshot_name, CAST(regexp_extract(snapshot_name, '_([0-9]{14})_REFERENCE', 1) AS BIGINT) AS ts
    FROM snapshot_lines WHERE regexp_full_match(snapshot_name, '^ADSERVER_[^_/]+_[0-9]{14}_REFERENCE\.tar\.gz$')
),
newest AS (SELECT arg_max(snapshot_name, ts) AS snapshot_name FROM archives),
io AS (
    SELECT f[1] AS insertion_order_cd, f[2] AS insertion_order_name, f[4] AS reseller_name
    FROM (SELECT string_split(regexp_replace(line_txt, '\r$', ''), '|^') AS f FROM snapshot_lines
          WHERE member_name = 'InsertionOrder.txt' AND line_no > 1 AND snapshot_name = (SELECT snapshot_name FROM newest))
),
camp AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS campaign_id, f[2] AS campaign_name, f[3] AS insertion_order_cd
    FROM (SELECT string_split(regexp_replace(line_txt, '\r$', ''), '|^') AS f FROM snapshot_lines
          WHERE member_name = 'Campaign.txt' AND line_no > 1 AND snapshot_name = (SELECT snapshot_name FROM newest))
),
rc AS (
    SELECT DISTINCT io.insertion_order_cd, coalesce(io.insertion_order_name, '') AS insertion_order_name,
           camp.campaign_id, camp.campaign_name
    FROM io JOIN camp ON camp.insertion_order_cd = io.insertion_order_cd WHERE io.reseller_name = 'GLOBETRAX'
),
imps AS (
    SELECT transaction_dt, campaign_id, pcc, sum(impressions) AS impressions, sum(clicks) AS clicks
    FROM action WHERE transaction_dt = DATE '2026-02-09' AND campaign_id IN (SELECT campaign_id FROM rc)
    GROUP BY ALL
),
latest AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', record_load_ts) AS record_load_ts) FROM agencies a WHERE record_load_ts = (SELECT max(record_load_ts) FROM agencies b WHERE b.pcc = a.pcc)
),
agency AS (
    SELECT pcc, arg_min(agency_name, agency_name) AS agency_name,
           arg_min(country_cd, (agency_name, country_cd, region_cd)) AS country_cd,
           arg_min(region_cd, (agency_name, country_cd, region_cd)) AS region_cd
    FROM latest GROUP BY pcc
)
