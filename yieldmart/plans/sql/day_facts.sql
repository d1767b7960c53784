SELECT * EXCLUDE (fetched_at) FROM facts WHERE day = DATE '2025-06-27'
