-- uses: base
SELECT customer_id, tenure_months FROM base WHERE churned = false
