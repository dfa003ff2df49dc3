WITH edges AS (
  SELECT src, dst, min(recorded_at) AS since
  FROM friend_edges WHERE dst IS NOT NULL AND src <> dst GROUP BY src, dst
)
SELECT
  r.request_id, r.user_a, r.user_b, r.requested_at,
  CASE WHEN r.user_a <> r.user_b THEN
    EXISTS (SELECT 1 FROM edges e WHERE e.src = r.user_a AND e.dst = r.user_b AND e.since <= r.requested_at)
    AND EXISTS (SELECT 1 FROM edges e WHERE e.src = r.user_b AND e.dst = r.user_a AND e.since <= r.requested_at)
  END AS are_friends,
  CASE WHEN r.user_a <> r.user_b THEN (
    SELECT count(*) FROM edges x JOIN edges y ON x.dst = y.dst
    WHERE x.src = r.user_a AND y.src = r.user_b AND x.since <= r.requested_at AND y.since <= r.requested_at
  ) END AS n_common
FROM pair_lookups r
