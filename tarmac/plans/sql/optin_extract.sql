-- Opted-in vendors per agency and vendor type (DuckDB).
{optin_chain}
SELECT pcc, vendor_type_cd, string_agg(DISTINCT vendor_cd, ',' ORDER BY vendor_cd) AS vendor_list,
       count(DISTINCT vendor_cd) AS vendor_count
FROM state WHERE action_cd = 'A' GROUP BY ALL
