-- Current orders x campaigns of reseller GLOBETRAX (DuckDB).
{reseller_chain}
SELECT * FROM rc
