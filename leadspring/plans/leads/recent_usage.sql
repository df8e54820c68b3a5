SELECT * FROM credit_usage WHERE created_at >= TIMESTAMPTZ '2026-05-11 09:00:00+00'
