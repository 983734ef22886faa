-- Pages coded OTH on 2026-02-09 that no earlier day had as OTH (DuckDB).
{current_feed_rows}
, action AS (
    SELECT c.*, CASE WHEN c.page_cd IS NULL THEN NULL ELSE coalesce(m.action_cd, 'OTH') END AS action_cd
    FROM coded c LEFT JOIN page_action_map m ON m.page_cd = c.page_cd
)
SELECT DISTINCT page_cd FROM action WHERE transaction_dt = DATE '2026-02-09' AND action_cd = 'OTH' AND page_cd IS NOT NULL
EXCEPT
SELECT page_cd FROM action WHERE transaction_dt < DATE '2026-02-09' AND action_cd = 'OTH'
