WITH RECURSIVE all_links AS (
    SELECT DISTINCT taxpayer_id AS account, nric
    FROM validated_records
    WHERE taxpayer_id IS NOT NULL AND rule_nric_format
),
links AS (
    FROM all_links QUALIFY count(*) OVER (PARTITION BY nric) <= 20
),
reached(account, other) AS (
    SELECT account, account FROM all_links
    UNION
    SELECT reached.account, b.account
    FROM reached
    JOIN links a ON a.account = reached.other
    JOIN links b USING (nric)
)
SELECT reached.account, min(other) AS group_id, count(DISTINCT other) AS accounts, count(DISTINCT nric) AS nrics
FROM reached
LEFT JOIN links ON links.account = other
GROUP BY ALL
