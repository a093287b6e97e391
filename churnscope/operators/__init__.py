"""DataFrame-to-DataFrame operators: audits, cleaning, KPIs, risk, trends, billing, change feed."""
