SELECT * FROM pool_points WHERE pool_id NOT IN (SELECT pool FROM pools)
