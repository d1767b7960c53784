SELECT *, true AS is_active FROM versioned_facts WHERE day = DATE '2025-06-25'
