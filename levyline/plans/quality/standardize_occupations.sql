WITH spellings AS (
    SELECT occupation, lower(occupation) AS name, count(*) AS row_count
    FROM cleaned_records
    WHERE occupation != ''
    GROUP BY ALL
)
SELECT a.occupation, a.row_count, b.occupation AS standard_occupation, b.row_count AS standard_count
FROM spellings a
JOIN spellings b ON abs(length(a.name) - length(b.name)) <= 1
-- DuckDB's own edit distance counts bytes, so every possible edit is tried instead.
WHERE a.name = b.name OR list_bool_or([
    a.name[:i] = b.name[:i]
    AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:]) OR a.name[i + 1:] = b.name[i + 2:])
    FOR i IN range(length(a.name) + 1)])
QUALIFY row_number() OVER (PARTITION BY a.occupation ORDER BY b.row_count DESC, b.occupation) = 1
