-- Rows and impressions per day of the coded fact (DuckDB).
{current_feed_rows}
SELECT transaction_dt, count(*) AS row_count, sum(impressions) AS impressions FROM coded GROUP BY transaction_dt
