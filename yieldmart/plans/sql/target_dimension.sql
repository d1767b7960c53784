SELECT DISTINCT pool AS pool_id, * EXCLUDE (pool) FROM pools WHERE protocol_slug IN (SELECT slug FROM target_projects)
