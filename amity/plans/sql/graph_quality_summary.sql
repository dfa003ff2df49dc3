WITH edges AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst
),
pairs AS (
  SELECT x.src AS user_a, x.dst AS user_b
  FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src
  WHERE x.src < x.dst
)
SELECT (SELECT count(*) FROM friend_edges) AS n_rows,
       (SELECT count(*) FROM friend_edges WHERE dst IS NULL) AS n_null_dst,
       (SELECT count(*) FROM friend_edges WHERE dst = src) AS n_self,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM friend_edges WHERE dst IS NOT NULL AND src <> dst) - (SELECT count(*) FROM edges) AS n_repeats,
       (SELECT count(*) FROM edges x WHERE NOT EXISTS (SELECT 1 FROM edges y WHERE y.src = x.dst AND y.dst = x.src)) AS n_one_way,
       (SELECT count(*) FROM pairs) AS n_friend_pairs,
       (SELECT count(*) FROM friend_edges WHERE loaded_at - recorded_at > INTERVAL 24 HOUR) AS n_late
