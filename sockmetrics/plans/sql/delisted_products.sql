, found AS (SELECT sock_id, ts FROM products WHERE sock_id <> ''), numbered AS (
  SELECT *, sum(starts) OVER (ORDER BY ts) AS poll FROM (
    SELECT *, CASE WHEN ts - lag(ts) OVER (ORDER BY ts) <= INTERVAL 5 SECOND THEN 0 ELSE 1 END AS starts FROM found)
), polls AS (SELECT poll, min(ts) AS missing_since FROM numbered GROUP BY poll
), had AS (SELECT sock_id, poll, min(ts) AS first_ts, max(ts) AS last_ts FROM numbered GROUP BY sock_id, poll
), runs AS (
  SELECT sock_id, last_ts AS last_seen, poll + 1 AS poll, lead(first_ts) OVER (PARTITION BY sock_id ORDER BY poll) AS returned_at,
    coalesce(lead(poll) OVER (PARTITION BY sock_id ORDER BY poll), (SELECT max(poll) + 1 FROM polls)) - poll - 1 AS polls_missed
  FROM had
)
SELECT sock_id, last_seen, missing_since, CAST(polls_missed AS BIGINT) AS polls_missed, returned_at
FROM runs JOIN polls USING (poll) WHERE polls_missed > 0
