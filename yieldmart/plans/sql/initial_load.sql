SELECT * FROM fetched_facts
