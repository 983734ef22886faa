-- Opt-in members classified by name (DuckDB).
WITH m AS (SELECT DISTINCT bundle_name, member_name FROM optin_lines)
SELECT bundle_name, member_name,
       CASE WHEN NOT suffix(member_name, '.csv') THEN 'bad_type'
            WHEN NOT regexp_full_match(member_name, '^[A-Za-z0-9]{4}_2[0-9]{3}[01][0-9][0-3][0-9](_GDS|_[0-9]{2})?\.csv$') THEN 'bad_name'
            ELSE 'ok' END AS status,
       CASE WHEN suffix(member_name, '.csv') AND regexp_full_match(member_name, '^[A-Za-z0-9]{4}_2[0-9]{3}[01][0-9][0-3][0-9](_GDS|_[0-9]{2})?\.csv$')
            THEN substr(member_name, 1, 4) END AS sc_pcc,
       CASE WHEN NOT (suffix(member_name, '.csv') AND regexp_full_match(member_name, '^[A-Za-z0-9]{4}_2[0-9]{3}[01][0-9][0-3][0-9](_GDS|_[0-9]{2})?\.csv$')) THEN NULL
            WHEN suffix(member_name, '_GDS.csv') THEN 'G'
            WHEN regexp_matches(member_name, '_[0-9]{2}\.csv$') THEN 'Q' ELSE 'A' END AS file_type
FROM m
