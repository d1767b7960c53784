SELECT *, true AS is_active FROM versioned_facts
