-- uses: base
SELECT customer_id, churned, tenure_months, monthly_charges, contract_type FROM base
