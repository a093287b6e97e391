SELECT DISTINCT * FROM usage_activity
