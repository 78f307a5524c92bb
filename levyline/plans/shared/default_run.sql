-- The run that single-run jobs act as.
SELECT 'run_20260101T000000+0800' AS run_id, TIMESTAMPTZ '2026-01-01 00:00:00+08' AS run_ts
