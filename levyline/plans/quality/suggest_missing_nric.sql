WITH named AS (
    SELECT *, lower(trim(full_name, ' ')) AS name FROM validated_records WHERE name != ''
)
SELECT a.record_id, b.nric AS suggested_nric, min((a.name != b.name)::INT) AS distance,
       count(*) OVER (PARTITION BY a.record_id) AS candidates
FROM named a
JOIN named b ON a.postal_code = b.postal_code AND abs(length(a.name) - length(b.name)) <= 1
-- DuckDB's own edit distance counts bytes, so every possible edit is tried instead.
WHERE NOT a.rule_nric_format AND b.is_valid AND list_bool_or([
    a.name[:i] = b.name[:i]
    AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:]) OR a.name[i + 1:] = b.name[i + 2:])
    FOR i IN range(length(a.name) + 1)])
GROUP BY a.record_id, b.nric
