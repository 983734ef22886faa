-- Tags of the current standard feed that are not placements, with impressions (DuckDB).
{current_feed_rows}
SELECT tag_id, sum(is_imp) AS impressions FROM std
WHERE tag_id NOT IN (SELECT placement_id FROM placements) GROUP BY tag_id
