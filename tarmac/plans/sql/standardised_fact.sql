-- The daily fact with upper-cased codes (DuckDB).
{current_feed_rows}
SELECT * FROM coded
