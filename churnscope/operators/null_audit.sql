SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers', 'tenure_months', count(*) FILTER (WHERE tenure_months IS NULL) FROM customers
UNION ALL SELECT 'customers', 'monthly_charges', count(*) FILTER (WHERE monthly_charges IS NULL) FROM customers
UNION ALL SELECT 'usage_activity', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM usage_activity
UNION ALL SELECT 'usage_activity', 'calls_made', count(*) FILTER (WHERE calls_made IS NULL) FROM usage_activity
UNION ALL SELECT 'usage_activity', 'data_used_gb', count(*) FILTER (WHERE data_used_gb IS NULL) FROM usage_activity
