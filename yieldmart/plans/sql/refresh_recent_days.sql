SELECT * FROM versioned_facts WHERE day BETWEEN DATE '2025-06-19' AND DATE '2025-06-25'
