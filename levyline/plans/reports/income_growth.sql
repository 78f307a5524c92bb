WITH yearly AS (
    FROM refresh_datamart
    QUALIFY row_number() OVER (PARTITION BY taxpayer_id, assessment_year ORDER BY version DESC, return_key DESC) = 1
)
SELECT this.assessment_year, this.occupation, count(*) AS taxpayers,
       median((this.annual_income - earlier.annual_income) / earlier.annual_income) AS median_growth,
       count(*) FILTER (2 * this.annual_income <= earlier.annual_income) AS halved
FROM yearly this
JOIN yearly earlier
    ON earlier.taxpayer_id = this.taxpayer_id AND earlier.assessment_year = this.assessment_year - 1
WHERE earlier.annual_income > 0
GROUP BY ALL
