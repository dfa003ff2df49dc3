WITH u AS (SELECT * FROM friend_edges WHERE dst IS NOT NULL AND src <> dst)
SELECT src, dst, min(recorded_at) AS first_recorded_at, min(loaded_at) AS first_loaded_at FROM u GROUP BY src, dst
