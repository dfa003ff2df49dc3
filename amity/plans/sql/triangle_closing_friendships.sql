WITH edges AS (
  SELECT src, dst, min(recorded_at) AS t FROM friend_edges WHERE dst IS NOT NULL AND src <> dst GROUP BY ALL
),
links AS (
  SELECT x.src AS u, x.dst AS v, greatest(x.t, y.t) AS since
  FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src
),
closing AS (
  SELECT DISTINCT p.u, p.v
  FROM links p JOIN links a ON a.u = p.u AND a.since < p.since
               JOIN links b ON b.u = p.v AND b.v = a.v AND b.since < p.since
  WHERE p.u < p.v
)
SELECT CAST(date_trunc('month', p.since) AS DATE) AS month, count(*) AS n_pairs, count(c.u) AS n_closing,
       count(c.u) / count(*) AS share
FROM links p LEFT JOIN closing c ON c.u = p.u AND c.v = p.v
WHERE p.u < p.v GROUP BY ALL
