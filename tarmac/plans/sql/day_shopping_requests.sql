-- The day's requests per responding carrier (DuckDB).
{shopping_day}
SELECT * FROM day_requests
