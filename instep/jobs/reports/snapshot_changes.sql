-- The full outer join of each completed run's machines with those of its source's run before.
WITH pairs AS (
    SELECT *, lag(sync_time) OVER (PARTITION BY source_name ORDER BY sync_time) AS previous
    FROM (SELECT DISTINCT source_name, sync_time FROM sync_runs WHERE completed)
    QUALIFY previous IS NOT NULL
),
listed AS (
    FROM instance_extracts WHERE arn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_name, sync_time, arn ORDER BY seq DESC) = 1
),
later AS (SELECT l.* FROM listed l JOIN pairs USING (source_name, sync_time)),
earlier AS (
    SELECT l.* REPLACE (p.sync_time AS sync_time)
    FROM listed l JOIN pairs p ON l.source_name = p.source_name AND l.sync_time = p.previous
),
compared AS (
    SELECT source_name, sync_time, arn,
           CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',',
               if(o.instance_type IS DISTINCT FROM n.instance_type, 'instance_type', NULL),
                     if(o.state_name IS DISTINCT FROM n.state_name, 'state_name', NULL),
                     if(o.owner_email IS DISTINCT FROM n.owner_email, 'owner_email', NULL),
                     if(o.tags IS DISTINCT FROM n.tags, 'tags', NULL)) AS differing,
           o.seq AS old_seq, n.seq AS new_seq
    FROM earlier o FULL JOIN later n USING (source_name, sync_time, arn)
)
SELECT source_name, sync_time, arn, change,
       if(change = 'changed', differing, NULL) AS changed_columns, old_seq, new_seq
FROM compared
WHERE change <> 'changed' OR differing <> ''
