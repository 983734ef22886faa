-- Numbered, split data rows of every opt-in member (DuckDB).
WITH l AS (
    SELECT bundle_name, member_name, line_no, regexp_replace(line_txt, '\r$', '') AS line_txt FROM optin_lines
), ne AS (
    SELECT *, row_number() OVER (PARTITION BY bundle_name, member_name ORDER BY line_no) AS rk FROM l WHERE line_txt <> ''
)
SELECT bundle_name || '/' || member_name AS file_name, rk - 1 AS line_id, line_txt,
       CAST(len(string_split(line_txt, ',')) AS INTEGER) AS field_count,
       string_split(line_txt, ',')[1] AS region_cd, string_split(line_txt, ',')[2] AS country_cd,
       string_split(line_txt, ',')[3] AS agency_cd, string_split(line_txt, ',')[4] AS vendor_type_cd,
       string_split(line_txt, ',')[5] AS vendor_cd, string_split(line_txt, ',')[6] AS action_cd
FROM ne WHERE rk > 1
