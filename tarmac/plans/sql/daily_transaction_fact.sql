-- Daily impressions and clicks per fact key over all current deliveries (DuckDB).
{current_feed_rows}
SELECT * FROM fact
