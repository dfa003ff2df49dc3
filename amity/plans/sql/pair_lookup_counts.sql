WITH edges AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst
)
, req AS (
  SELECT request_id, user_a, user_b,
         CASE WHEN user_b IS NOT NULL AND user_a <> user_b THEN least(user_a, user_b) END AS lo,
         CASE WHEN user_b IS NOT NULL AND user_a <> user_b THEN greatest(user_a, user_b) END AS hi
  FROM pair_lookups
),
q AS (SELECT DISTINCT lo, hi FROM req WHERE lo IS NOT NULL),
ans AS (
  SELECT q.lo, q.hi,
         EXISTS (SELECT 1 FROM edges e WHERE e.src = q.lo AND e.dst = q.hi)
           AND EXISTS (SELECT 1 FROM edges e WHERE e.src = q.hi AND e.dst = q.lo) AS are_friends,
         (SELECT count(*) FROM edges x JOIN edges y ON x.dst = y.dst WHERE x.src = q.lo AND y.src = q.hi) AS n_common
  FROM q
)
SELECT r.request_id, r.user_a, r.user_b, a.are_friends, a.n_common
FROM req r LEFT JOIN ans a ON a.lo = r.lo AND a.hi = r.hi
