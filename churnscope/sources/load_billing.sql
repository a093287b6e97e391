SELECT DISTINCT * FROM billing_history
