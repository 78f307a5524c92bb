WITH filed AS (
    SELECT taxpayer_id, assessment_year FROM stored_returns
    UNION
    SELECT taxpayer_id, assessment_year FROM valid_records
),
careers AS (
    SELECT list(assessment_year) AS years, min(assessment_year) AS cohort_year,
           count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM filed
    GROUP BY taxpayer_id
)
SELECT cohort_year, assessment_year, count(*) AS filers, count(*) / min(cohort_size) AS retention,
       count(*) FILTER (assessment_year > cohort_year AND NOT list_contains(years, assessment_year - 1))
           AS returned,
       count(*) FILTER (NOT list_contains(years, assessment_year + 1)) AS lapsing
FROM (SELECT *, unnest(years) AS assessment_year FROM careers)
GROUP BY ALL
