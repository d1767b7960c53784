SELECT * EXCLUDE (position, item) FROM pool_records WHERE protocol_slug IN (SELECT slug FROM target_projects)
