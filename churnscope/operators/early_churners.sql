-- uses: base
SELECT * FROM base WHERE churned AND tenure_months < 6
