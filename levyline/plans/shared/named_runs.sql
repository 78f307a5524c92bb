-- The scheduled runs with their ids, local days and order.
SELECT *,
       strftime(timezone('UTC', run_ts) + INTERVAL 8 HOUR, 'run_%Y%m%dT%H%M%S+0800') AS run_id,
       (timezone('UTC', run_ts) + INTERVAL 8 HOUR)::DATE AS local_date,
       row_number() OVER (ORDER BY run_ts) AS turn
FROM load_runs
