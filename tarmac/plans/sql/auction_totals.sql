-- Impressions and clicks of current standard-feed rows per auction and ids (DuckDB).
{current_feed_rows}
SELECT * FROM totals
