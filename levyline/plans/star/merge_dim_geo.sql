WITH run AS (FROM default_run),
old AS (
    SELECT geo_id, postal_code, region, created_run_id, last_seen_run_id, n.created_at, n.updated_at
    FROM stored_geo
    JOIN normalize_audit_times n USING (postal_code)
)
SELECT * FROM old ANTI JOIN build_dim_geo USING (postal_code)
UNION ALL
SELECT new.*, run_id, run_id, run_ts, run_ts FROM build_dim_geo new ANTI JOIN old USING (postal_code), run
UNION ALL
SELECT old.* REPLACE (run_id AS last_seen_run_id)
FROM old SEMI JOIN build_dim_geo USING (postal_code), run
WHERE updated_at > run_ts
UNION ALL
SELECT new.*, created_run_id, run_id, coalesce(created_at, run_ts), run_ts
FROM old JOIN build_dim_geo new USING (postal_code), run
WHERE (updated_at > run_ts) IS NOT TRUE
