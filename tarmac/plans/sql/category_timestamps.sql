-- Categories with their repaired dotted timestamps (DuckDB).
WITH l AS (
    SELECT snapshot_name, string_split(regexp_replace(line_txt, '\r$', ''), '|^') AS f
    FROM snapshot_lines WHERE member_name = 'AllCategories.txt' AND line_no > 1
), p AS (
    SELECT snapshot_name, f[1] AS category_cd, f[4] AS c, f[5] AS u FROM l
)
SELECT snapshot_name, category_cd,
       CASE WHEN regexp_full_match(c, '[0-9]{2}-[0-9]{2}-[0-9]{2} [0-9]{2}[.:][0-9]{2}[.:][0-9]{2}') THEN
           try_strptime(CASE WHEN CAST(substr(c, 7, 2) AS INTEGER) < 70 THEN '20' ELSE '19' END || substr(c, 7, 2)
                        || substr(c, 3, 4) || substr(c, 1, 2) || ' ' || replace(substr(c, 10), '.', ':'),
                        '%Y-%m-%d %H:%M:%S') END AS created_ts,
       CASE WHEN regexp_full_match(u, '[0-9]{2}-[0-9]{2}-[0-9]{2} [0-9]{2}[.:][0-9]{2}[.:][0-9]{2}') THEN
           try_strptime(CASE WHEN CAST(substr(u, 7, 2) AS INTEGER) < 70 THEN '20' ELSE '19' END || substr(u, 7, 2)
                        || substr(u, 3, 4) || substr(u, 1, 2) || ' ' || replace(substr(u, 10), '.', ':'),
                        '%Y-%m-%d %H:%M:%S') END AS updated_ts
FROM p
