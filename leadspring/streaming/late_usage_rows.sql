SELECT DISTINCT * FROM credit_usage WHERE received_at > created_at + INTERVAL 24 HOUR
