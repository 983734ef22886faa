-- Distinct city pairs of the fact with a value longer than three characters (DuckDB).
{current_feed_rows}
SELECT DISTINCT kv_ecy_start_city_value, kv_aac_end_city_value FROM fact
WHERE length(kv_ecy_start_city_value) > 3 OR length(kv_aac_end_city_value) > 3
