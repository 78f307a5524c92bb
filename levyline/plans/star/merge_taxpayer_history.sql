WITH run AS (FROM default_run),
both_sides AS (
    SELECT *, 0 AS side, version AS place FROM stored_taxpayers
    UNION ALL BY NAME
    SELECT *, 1 AS side, first_record_id AS place, false AS is_current, run_id AS created_run_id,
           run_id AS last_seen_run_id, run_ts AS created_at, run_ts AS updated_at
    FROM build_dim_taxpayer, run
),
line_up AS (
    SELECT struct_pack(taxpayer_id, nric, full_name, filing_status, residential_status,
                       number_of_dependents, occupation, postal_code, housing_type, geo_id) AS content,
           side, place, is_current, created_run_id, last_seen_run_id, created_at, updated_at
    FROM both_sides
),
survivors AS (
    SELECT * REPLACE (
               if(side = 1, first_value(created_run_id) OVER copies, created_run_id) AS created_run_id,
               if(side = 1, first_value(created_at) OVER copies, created_at) AS created_at),
           bool_or(is_current) OVER copies AS was_current
    FROM line_up
    WINDOW copies AS (PARTITION BY content ORDER BY side, place)
    QUALIFY lead(side) OVER copies IS NULL
)
SELECT unnest(content), created_run_id, last_seen_run_id, created_at,
       if(was_current AND lead(side) OVER history IS NOT NULL, run_ts, updated_at) AS updated_at,
       row_number() OVER history AS version,
       updated_at AS effective_start,
       lead(updated_at, 1, TIMESTAMPTZ '2262-04-11 00:00:00+08') OVER history AS effective_end,
       lead(side) OVER history IS NULL AS is_current
FROM survivors, run
WINDOW history AS (PARTITION BY content.taxpayer_id ORDER BY updated_at, side, place)
