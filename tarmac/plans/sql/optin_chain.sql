-- Shared prefix (DuckDB): opt-in validation, file ids, master checks, applied rules and state
-- over every member of optin_lines with the latest agency rows.
WITH l AS (
    SELECT bundle_name, member_name, line_no, regexp_replace(line_txt, '\r$', '') AS t FROM optin_lines
),
members AS (SELECT DISTINCT bundle_name, member_name FROM optin_lines),
ne AS (SELECT *, row_number() OVER (PARTITION BY bundle_name, member_name ORDER BY line_no) AS rk FROM l WHERE t <> ''),
hdr AS (SELECT bundle_name, member_name, max(t) FILTER (WHERE rk = 1) AS header, count(*) - 1 AS data_rows FROM ne GROUP BY ALL),
mem AS (
    SELECT m.bundle_name, m.member_name, m.bundle_name || '/' || m.member_name AS file_name,
           CASE WHEN NOT suffix(m.member_name, '.csv') THEN 1
                WHEN NOT regexp_full_match(m.member_name, '^[A-Za-z0-9]{4}_2[0-9]{3}[01][0-9][0-3][0-9](_GDS|_[0-9]{2})?\.csv$') THEN 1
                ELSE 0 END AS name_err,
           CASE WHEN h.header IS NULL THEN 1
                WHEN list_transform(string_split(h.header, ','), lambda x: upper(regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')))
                     <> ['REGION_CODE', 'COUNTRY_CODE', 'AGENCY_CODE', 'VENDOR_TYPE', 'VENDOR_CODE', 'ACTION_CODE'] THEN 1
                WHEN coalesce(h.data_rows, 0) = 0 THEN 1 ELSE 0 END AS header_err
    FROM members m LEFT JOIN hdr h USING (bundle_name, member_name)
),
data_rows AS (
    SELECT bundle_name, member_name, bundle_name || '/' || member_name AS file_name, rk - 1 AS line_id,
           t AS line_txt, string_split(t, ',') AS f
    FROM ne WHERE rk > 1
),
fields AS (
    SELECT file_name, line_id, CAST(i AS INTEGER) AS field_no,
           regexp_replace(f[i], '^[ \t]+|[ \t]+$', '', 'g') AS v
    FROM data_rows, range(1, 7) r(i) WHERE i <= len(f)
),
field_errs AS (
    SELECT file_name, line_id, field_no, 'blank' AS error FROM fields WHERE v = ''
    UNION ALL
    SELECT file_name, line_id, field_no, 'length' FROM fields
    WHERE NOT ((field_no IN (1, 4) AND length(v) = 3) OR (field_no IN (2, 5) AND length(v) = 2)
               OR (field_no = 3 AND (length(v) = 4 OR v = '**')) OR (field_no = 6 AND length(v) = 1))
    UNION ALL
    SELECT file_name, line_id, field_no, 'pattern' FROM fields
    WHERE v <> '' AND ((field_no IN (1, 4) AND length(v) = 3) OR (field_no IN (2, 5) AND length(v) = 2)
                       OR (field_no = 3 AND (length(v) = 4 OR v = '**')) OR (field_no = 6 AND length(v) = 1))
      AND NOT regexp_full_match(v, CASE field_no WHEN 1 THEN '[A-Za-z]{3}' WHEN 2 THEN '\*\*|[A-Za-z]{2}'
                                                 WHEN 3 THEN '\*\*|[A-Za-z0-9]{4}' WHEN 4 THEN '[A-Za-z]{3}'
                                                 WHEN 5 THEN '[A-Za-z0-9]{2}' ELSE '[AaDd]' END)
),
all_row_errs AS (
    SELECT file_name, line_id, 0 AS field_no, 'field_count' AS error FROM data_rows WHERE len(f) <> 6
    UNION ALL
    SELECT file_name, line_id, 0, 'delimiter_hint' FROM data_rows WHERE len(f) <> 6 AND contains(line_txt, ';')
    UNION ALL
    SELECT * FROM field_errs
),
row_errs AS (
    SELECT e.* FROM all_row_errs e JOIN mem m ON m.file_name = e.file_name WHERE m.header_err = 0
),
status AS (
    SELECT m.file_name, m.bundle_name, m.member_name,
           CAST(m.name_err + m.header_err + (SELECT count(*) FROM row_errs e WHERE e.file_name = m.file_name) AS BIGINT)
               AS error_count
    FROM mem m
),
ids AS (
    SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS BIGINT) AS file_id FROM status WHERE error_count = 0
),
latest AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', record_load_ts) AS record_load_ts) FROM agencies a WHERE record_load_ts = (SELECT max(record_load_ts) FROM agencies b WHERE b.pcc = a.pcc)
),
acc AS (
    SELECT r.file_name, r.line_id, substr(r.member_name, 1, 4) AS sc_pcc,
           upper(regexp_replace(r.f[1], '^[ \t]+|[ \t]+$', '', 'g')) AS region_cd,
           upper(regexp_replace(r.f[2], '^[ \t]+|[ \t]+$', '', 'g')) AS country_cd,
           upper(regexp_replace(r.f[3], '^[ \t]+|[ \t]+$', '', 'g')) AS agency_cd,
           upper(regexp_replace(r.f[4], '^[ \t]+|[ \t]+$', '', 'g')) AS vendor_type_cd,
           upper(regexp_replace(r.f[5], '^[ \t]+|[ \t]+$', '', 'g')) AS vendor_cd,
           upper(regexp_replace(r.f[6], '^[ \t]+|[ \t]+$', '', 'g')) AS action_cd
    FROM data_rows r JOIN ids USING (file_name)
),
master_errs AS (
    SELECT file_name, line_id, 'region' AS "check" FROM acc WHERE region_cd NOT IN (SELECT region_cd FROM latest)
    UNION ALL
    SELECT file_name, line_id, 'country' FROM acc a WHERE country_cd <> '**'
      AND NOT EXISTS (SELECT 1 FROM latest g WHERE g.country_cd = a.country_cd AND g.region_cd = a.region_cd)
    UNION ALL
    SELECT file_name, line_id, 'agency' FROM acc WHERE agency_cd <> '**' AND agency_cd NOT IN (SELECT pcc FROM latest)
    UNION ALL
    SELECT file_name, line_id, 'vendor_type' FROM acc WHERE vendor_type_cd NOT IN ('AIR', 'HTL', 'CAR', 'RAL', 'CRU')
    UNION ALL
    SELECT file_name, line_id, 'sc_pcc' FROM acc WHERE sc_pcc NOT IN (SELECT pcc FROM latest)
),
rules AS (
    SELECT a.*, ids.file_id FROM acc a JOIN ids USING (file_name)
    WHERE NOT EXISTS (SELECT 1 FROM master_errs e WHERE e.file_name = a.file_name AND e.line_id = a.line_id)
),
applied AS (
    SELECT DISTINCT r.file_id, r.line_id, g.pcc, r.vendor_type_cd, r.vendor_cd, r.action_cd
    FROM rules r JOIN (SELECT DISTINCT pcc, country_cd, region_cd FROM latest) g
      ON (r.country_cd = '**' AND r.agency_cd = '**' AND g.region_cd = r.region_cd)
      OR (r.country_cd <> '**' AND r.agency_cd = '**' AND g.region_cd = r.region_cd AND g.country_cd = r.country_cd)
      OR (r.agency_cd <> '**' AND g.pcc = r.agency_cd)
),
state AS (
    SELECT pcc, vendor_type_cd, vendor_cd,
           arg_max(action_cd, (file_id, line_id)) AS action_cd, arg_max(file_id, (file_id, line_id)) AS file_id,
           arg_max(line_id, (file_id, line_id)) AS line_id
    FROM applied GROUP BY ALL
)
