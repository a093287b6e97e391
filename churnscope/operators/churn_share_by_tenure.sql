-- uses: base
WITH bands AS (
    SELECT
        CASE
            WHEN tenure_months <= 3 THEN '0-3 months'
            WHEN tenure_months <= 6 THEN '4-6 months'
            WHEN tenure_months <= 12 THEN '7-12 months'
            WHEN tenure_months <= 24 THEN '13-24 months'
            ELSE '25+ months'
        END AS tenure_group,
        count(*) AS churned,
        min(tenure_months) AS lowest
    FROM base
    WHERE churned
    GROUP BY 1
),
sums AS (
    SELECT *, sum(churned) OVER () AS everyone, sum(churned) OVER (ORDER BY lowest) AS so_far FROM bands
)
SELECT
    tenure_group, churned,
    CAST(CAST((20000 * churned + everyone) // (2 * everyone) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS share_of_churn,
    CAST(CAST((20000 * so_far + everyone) // (2 * everyone) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS cumulative_share
FROM sums
ORDER BY lowest
