-- All rows but those of one source from before its sync.
SELECT seq, source_name, sync_time, arn
FROM instance_extracts
WHERE (source_name = 'prod' AND sync_time < TIMESTAMPTZ '2024-03-01 00:00:00+00') IS NOT TRUE
