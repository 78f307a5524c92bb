WITH checked AS (
    SELECT *, if(rule = 'rule_chargeable_income', (abs(income_gap) <= 1) IS TRUE, passed) IS FALSE AS fails
    FROM rule_results
    WHERE NOT is_valid
)
SELECT record_id, income_gap, NOT bool_or(fails) AS released,
       coalesce(string_agg(rule, ',' ORDER BY rule_no) FILTER (fails), '') AS still_failing
FROM checked
GROUP BY ALL
