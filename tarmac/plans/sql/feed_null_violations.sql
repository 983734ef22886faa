-- Nulls per declared-required feed column (DuckDB).
SELECT * FROM (
    UNPIVOT (SELECT 'std_feed' AS table_name,
                    count(*) FILTER (WHERE auction_id_64 IS NULL) AS auction_id_64,
                    count(*) FILTER (WHERE date_time IS NULL) AS date_time,
                    count(*) FILTER (WHERE is_imp IS NULL) AS is_imp,
                    count(*) FILTER (WHERE publisher_id IS NULL) AS publisher_id,
                    count(*) FILTER (WHERE site_id IS NULL) AS site_id,
                    count(*) FILTER (WHERE tag_id IS NULL) AS tag_id,
                    count(*) FILTER (WHERE insertion_order_id IS NULL) AS insertion_order_id,
                    count(*) FILTER (WHERE line_item_id IS NULL) AS line_item_id,
                    count(*) FILTER (WHERE creative_id IS NULL) AS creative_id,
                    count(*) FILTER (WHERE is_click IS NULL) AS is_click
             FROM std_feed)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE null_count
    UNION ALL
    UNPIVOT (SELECT 'kv_feed' AS table_name,
                    count(*) FILTER (WHERE date_time IS NULL) AS date_time,
                    count(*) FILTER (WHERE auction_id_64 IS NULL) AS auction_id_64,
                    count(*) FILTER (WHERE key IS NULL) AS key,
                    count(*) FILTER (WHERE value IS NULL) AS value
             FROM kv_feed)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
