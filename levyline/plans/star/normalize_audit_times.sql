WITH parsed AS (
    SELECT postal_code,
           [CASE WHEN regexp_full_match(
                     t, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
                 THEN if(regexp_matches(t, '(Z|[+-]\d\d:\d\d)$'), try_cast(t AS TIMESTAMPTZ),
                         timezone('UTC', try_cast(t AS TIMESTAMP)))
            END FOR t IN [created_at, updated_at]] AS instants,
           [strftime(timezone('UTC', t) + INTERVAL 8 HOUR, '%Y-%m-%dT%H:%M:%S.%f+08:00')
            FOR t IN instants] AS shown
    FROM stored_geo
)
SELECT postal_code, instants[1] AS created_at, instants[2] AS updated_at,
       shown[1] AS created_local, shown[2] AS updated_local
FROM parsed
