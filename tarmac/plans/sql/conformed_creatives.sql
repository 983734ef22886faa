-- Creatives joined to their positions per archive (DuckDB).
WITH c AS (
    SELECT snapshot_name, string_split(regexp_replace(line_txt, '\r$', ''), '|^') AS f
    FROM snapshot_lines WHERE member_name = 'Creative.txt' AND line_no > 1
), p AS (
    SELECT snapshot_name, string_split(regexp_replace(line_txt, '\r$', ''), '|^') AS f
    FROM snapshot_lines WHERE member_name = 'CreativePosition.txt' AND line_no > 1
)
SELECT DISTINCT c.snapshot_name, TRY_CAST(c.f[1] AS BIGINT) AS creative_id, c.f[2] AS campaign_cd,
       p.f[2] AS site_cd, p.f[3] AS page_cd, p.f[4] AS position_cd, c.f[3] AS creative_name,
       TRY_CAST(c.f[4] AS BIGINT) AS width, TRY_CAST(c.f[5] AS BIGINT) AS height
FROM c JOIN p ON c.snapshot_name = p.snapshot_name AND TRY_CAST(c.f[1] AS BIGINT) = TRY_CAST(p.f[1] AS BIGINT)
