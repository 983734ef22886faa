-- Rows of duplicated twelve-column groups of the coded fact per day (DuckDB).
{current_feed_rows}
, action AS (
    SELECT c.*, CASE WHEN c.page_cd IS NULL THEN NULL ELSE coalesce(m.action_cd, 'OTH') END AS action_cd
    FROM coded c LEFT JOIN page_action_map m ON m.page_cd = c.page_cd
),
groups AS (
    SELECT transaction_dt, count(*) AS n FROM action
    GROUP BY transaction_dt, campaign_id, creative_id, site_cd, page_cd, position_cd, host_cd, action_cd, pcc,
             segment_start_dt, kv_ecy_start_city_value, kv_aac_end_city_value
)
SELECT transaction_dt, sum(n) AS duplicated_rows FROM groups WHERE n > 1 GROUP BY transaction_dt
