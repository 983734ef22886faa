-- Second-newest day of current manifests per member, with its count (DuckDB).
{manifest_names}
, per_day AS (
    SELECT member_id, transaction_dt, count(*) AS manifest_count FROM flagged
    WHERE duplicate_manifest_ind = 'N' GROUP BY ALL
)
SELECT member_id, transaction_dt, manifest_count FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY transaction_dt DESC) AS rn FROM per_day)
WHERE rn = 2
