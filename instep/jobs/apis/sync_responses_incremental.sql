-- What three runs store. A form's cursor is the newest submit time that the run before could see.
WITH runs(run_no, previous, now) AS (
    VALUES (1, TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2024-02-01 00:00:00+00'),
           (2, TIMESTAMPTZ '2024-02-01 00:00:00+00', TIMESTAMPTZ '2024-03-01 00:00:00+00'),
           (3, TIMESTAMPTZ '2024-03-01 00:00:00+00', TIMESTAMPTZ 'infinity')
),
seen AS (
    SELECT *, max(submitted_at) FILTER (visible_at < previous)
                  OVER (PARTITION BY run_no, form_id) AS since
    FROM runs JOIN form_responses ON visible_at < now
)
SELECT form_id, response_id, submitted_at, visible_at, answers, run_no
FROM seen
WHERE submitted_at >= coalesce(since, submitted_at)
QUALIFY row_number() OVER (
    PARTITION BY form_id, response_id ORDER BY run_no DESC, visible_at DESC) = 1
