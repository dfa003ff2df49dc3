WITH t AS (SELECT src, dst, min(recorded_at) AS first FROM friend_edges WHERE dst IS NOT NULL AND src <> dst GROUP BY src, dst)
SELECT x.src AS user_a, x.dst AS user_b, greatest(x.first, y.first) AS since
FROM t x JOIN t y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
