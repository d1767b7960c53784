SELECT * EXCLUDE (snapshot_date) FROM pool_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()
