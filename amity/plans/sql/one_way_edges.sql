WITH t AS (SELECT src, dst, min(recorded_at) AS first FROM friend_edges WHERE dst IS NOT NULL AND src <> dst GROUP BY src, dst)
SELECT x.src, x.dst, x.first AS first_recorded_at
FROM t x WHERE NOT EXISTS (SELECT 1 FROM t y WHERE y.src = x.dst AND y.dst = x.src)
