"""Lead selection: recent usage, eligibility, CRM IDs and the query that joins them."""
