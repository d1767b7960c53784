SELECT * EXCLUDE (fetched_at) FROM facts
