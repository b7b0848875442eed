-- All rows but the stopped on-demand machines of two regions.
SELECT seq, arn, region, state_name, is_spot
FROM instance_extracts
WHERE (region IN ('west-2', 'east-1') AND state_name = 'stopped' AND NOT is_spot) IS NOT TRUE
