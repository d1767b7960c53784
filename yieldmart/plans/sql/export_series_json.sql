SELECT * EXCLUDE (fetched_at) FROM pool_points
