-- Missing required files and sidecars per archive (DuckDB).
WITH a AS (SELECT DISTINCT snapshot_name FROM snapshot_lines),
req AS (SELECT unnest(['Advertiser', 'AllCategories', 'Campaign', 'CampaignSite', 'CampaignTargeting', 'Creative',
                       'CreativePosition', 'InsertionOrder', 'SearchtermTargetingVars', 'Site']) AS m),
have AS (SELECT DISTINCT snapshot_name, member_name FROM snapshot_lines)
SELECT a.snapshot_name, req.m || '.txt' AS member_name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM have h WHERE h.snapshot_name = a.snapshot_name AND h.member_name = req.m || '.txt')
            THEN 'missing_file' ELSE 'missing_count' END AS finding
FROM a, req
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.snapshot_name = a.snapshot_name AND h.member_name = req.m || '.txt')
   OR NOT EXISTS (SELECT 1 FROM have h WHERE h.snapshot_name = a.snapshot_name AND h.member_name = req.m || '.txt.aud')
