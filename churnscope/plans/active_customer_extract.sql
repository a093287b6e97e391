-- uses: base
SELECT customer_id, contract_type, tenure_months, monthly_charges FROM base WHERE churned = false
