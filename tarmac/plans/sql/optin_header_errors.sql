-- Members with an empty file, a bad header or no data rows (DuckDB).
WITH l AS (
    SELECT bundle_name, member_name, line_no, regexp_replace(line_txt, '\r$', '') AS t FROM optin_lines
), m AS (SELECT DISTINCT bundle_name, member_name FROM optin_lines),
ne AS (SELECT *, row_number() OVER (PARTITION BY bundle_name, member_name ORDER BY line_no) AS rk FROM l WHERE t <> ''),
h AS (SELECT bundle_name, member_name, max(t) FILTER (WHERE rk = 1) AS header, count(*) - 1 AS data_rows FROM ne GROUP BY ALL),
j AS (
    SELECT m.bundle_name || '/' || m.member_name AS file_name, h.header, coalesce(h.data_rows, 0) AS data_rows
    FROM m LEFT JOIN h USING (bundle_name, member_name)
), e AS (
    SELECT file_name,
           CASE WHEN header IS NULL THEN 'empty_file'
                WHEN list_transform(string_split(header, ','), lambda x: upper(regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')))
                     <> ['REGION_CODE', 'COUNTRY_CODE', 'AGENCY_CODE', 'VENDOR_TYPE', 'VENDOR_CODE', 'ACTION_CODE'] THEN 'bad_header'
                WHEN data_rows = 0 THEN 'header_only' END AS error,
           coalesce(contains(header, ';'), false) AS delimiter_hint
    FROM j
)
SELECT * FROM e WHERE error IS NOT NULL
