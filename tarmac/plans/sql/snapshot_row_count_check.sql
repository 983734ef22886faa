-- Files whose newline count minus one differs from their sidecar (DuckDB).
WITH txt AS (
    SELECT snapshot_name, member_name,
           sum(1 + length(line_txt) - length(replace(line_txt, chr(10), ''))) - 1 AS counted_rows
    FROM snapshot_lines WHERE suffix(member_name, '.txt') GROUP BY ALL
), aud AS (
    SELECT snapshot_name, regexp_replace(member_name, '\.aud$', '') AS member_name,
           TRY_CAST(trim(regexp_replace(arg_min(line_txt, line_no), '\r$', '')) AS BIGINT) AS declared_rows
    FROM snapshot_lines WHERE suffix(member_name, '.txt.aud') GROUP BY ALL
)
SELECT t.snapshot_name, t.member_name, t.counted_rows, a.declared_rows
FROM txt t JOIN aud a USING (snapshot_name, member_name)
WHERE t.counted_rows IS DISTINCT FROM a.declared_rows
