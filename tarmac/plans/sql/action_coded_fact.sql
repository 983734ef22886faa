-- The standardised fact with its action code from the page map (DuckDB).
{current_feed_rows}
SELECT c.*, CASE WHEN c.page_cd IS NULL THEN NULL ELSE coalesce(m.action_cd, 'OTH') END AS action_cd
FROM coded c LEFT JOIN page_action_map m ON m.page_cd = c.page_cd
