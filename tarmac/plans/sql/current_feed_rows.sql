-- Shared prefix of the feed queries (DuckDB): the latest delivery stamp per
-- feed, member and hour, and the feed rows read from those deliveries.
WITH manifest AS (
    SELECT regexp_extract(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-([0-9]{10})-([0-9]{14})\.json$', 1) AS feed,
           regexp_extract(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-([0-9]{10})-([0-9]{14})\.json$', 2) AS member,
           regexp_extract(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-([0-9]{10})-([0-9]{14})\.json$', 3) AS hour,
           regexp_extract(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-([0-9]{10})-([0-9]{14})\.json$', 4) AS stamp
    FROM landing_files
    WHERE regexp_full_match(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-([0-9]{10})-([0-9]{14})\.json$')
),
valid_manifest AS (
    SELECT * FROM manifest
    WHERE try_strptime(hour, '%Y%m%d%H') IS NOT NULL AND try_strptime(stamp, '%Y%m%d%H%M%S') IS NOT NULL
),
current_delivery AS (
    SELECT feed, member, hour, max(stamp) AS stamp FROM valid_manifest GROUP BY feed, member, hour
),
std AS (
    SELECT s.* FROM std_feed s
    JOIN current_delivery c
      ON split_part(s.file_name, '/', 2) = c.member AND split_part(s.file_name, '/', 3) = c.feed
     AND split_part(s.file_name, '/', 4) = c.hour AND split_part(s.file_name, '/', 5) = c.stamp
    WHERE c.feed = 'standard_feed'
),
kv AS (
    SELECT k.* FROM kv_feed k
    JOIN current_delivery c
      ON split_part(k.file_name, '/', 2) = c.member AND split_part(k.file_name, '/', 3) = c.feed
     AND split_part(k.file_name, '/', 4) = c.hour AND split_part(k.file_name, '/', 5) = c.stamp
    WHERE c.feed = 'auction_kv_labels_feed'
),
totals AS (
    SELECT auction_id_64, tag_id, DATE '1970-01-01' + CAST(floor(date_time / 86400) AS INTEGER) AS transaction_dt,
           publisher_id, site_id, insertion_order_id, line_item_id AS campaign_id, creative_id,
           sum(is_imp) AS impressions, sum(is_click) AS clicks
    FROM std
    GROUP BY ALL
),
labels AS (
    SELECT auction_id_64, DATE '1970-01-01' + CAST(floor(date_time / 86400) AS INTEGER) AS transaction_dt_kv,
           max(CASE WHEN key = 'hst' THEN value END) AS host_cd,
           max(CASE WHEN key = 'pcc' THEN value END) AS pcc,
           max(CASE WHEN key = 'pdt' THEN value END) AS pdt_raw,
           max(CASE WHEN key = 'ecy' THEN value END) AS kv_ecy_start_city_value,
           max(CASE WHEN key = 'aac' THEN value END) AS kv_aac_end_city_value
    FROM kv
    GROUP BY ALL
),
fact AS (
    SELECT t.transaction_dt, t.campaign_id, t.creative_id, p.publisher_name AS site_cd, p.page_cd,
           p.position AS position_cd, l.host_cd, l.pcc,
           CASE WHEN regexp_full_match(l.pdt_raw, '[0-9]{8}') THEN CAST(try_strptime(l.pdt_raw, '%Y%m%d') AS DATE) END
               AS segment_start_dt,
           l.kv_ecy_start_city_value, l.kv_aac_end_city_value,
           sum(t.impressions) AS impressions, sum(t.clicks) AS clicks, DATE '2026-02-12' AS load_dt
    FROM totals t
    JOIN placements p ON p.placement_id = t.tag_id
    LEFT JOIN labels l ON l.auction_id_64 = t.auction_id_64
    GROUP BY ALL
),
coded AS (
    SELECT f.*, upper(f.kv_ecy_start_city_value) AS segment_start_city_cd,
           upper(f.kv_aac_end_city_value) AS segment_end_city_cd
    FROM (SELECT * REPLACE (upper(page_cd) AS page_cd, upper(host_cd) AS host_cd, upper(pcc) AS pcc) FROM fact) f
)
