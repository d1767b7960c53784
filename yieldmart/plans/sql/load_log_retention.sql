SELECT * FROM load_log WHERE dataset <> 'facts' OR loaded_at >= TIMESTAMPTZ '2025-06-27 12:00:00+00'
