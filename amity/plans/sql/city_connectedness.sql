WITH edges AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst
),
pairs AS (
  SELECT x.src AS user_a, x.dst AS user_b
  FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src
  WHERE x.src < x.dst
),
links AS (
  SELECT user_a AS u, user_b AS v FROM pairs UNION ALL SELECT user_b, user_a FROM pairs
),
split_lines AS (
  SELECT line_id, file_name, line_no, loaded_at, string_split(line, ',') AS f FROM profile_lines
),
parsed AS (
  SELECT line_id, file_name, line_no, loaded_at,
         CAST(trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS user_id,
         f[2] AS name, f[3] AS field_2, f[4] AS street, f[5] AS city, f[6] AS state,
         f[7] AS field_6, f[8] AS field_7, f[9] AS field_8,
         CASE WHEN regexp_full_match(trim(f[10], ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND CAST(split_part(trim(f[10], ' ' || chr(9) || chr(13) || chr(10)), '/', 3) AS INTEGER) >= 1
              THEN CAST(try_strptime(trim(f[10], ' ' || chr(9) || chr(13) || chr(10)), '%m/%d/%Y') AS DATE) END AS dob
  FROM split_lines
  WHERE len(f) = 10 AND regexp_full_match(trim(f[1], ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+')
),
cur AS (
  SELECT user_id, name, street, city, state, dob, loaded_at AS updated_at
  FROM parsed
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loaded_at DESC, file_name DESC, line_no DESC) = 1
)
, home AS (
  SELECT user_id, lower(trim(city, ' ' || chr(9) || chr(13) || chr(10))) AS city,
         lower(trim(state, ' ' || chr(9) || chr(13) || chr(10))) AS state FROM cur
),
placed AS (SELECT * FROM home WHERE city <> '' AND state <> ''),
size AS (SELECT city, state, count(*) AS n FROM placed GROUP BY ALL),
ties AS (
  SELECT CASE WHEN (a.city, a.state) <= (b.city, b.state) THEN a.city ELSE b.city END AS city_a,
         CASE WHEN (a.city, a.state) <= (b.city, b.state) THEN a.state ELSE b.state END AS state_a,
         CASE WHEN (a.city, a.state) <= (b.city, b.state) THEN b.city ELSE a.city END AS city_b,
         CASE WHEN (a.city, a.state) <= (b.city, b.state) THEN b.state ELSE a.state END AS state_b
  FROM pairs JOIN placed a ON a.user_id = user_a JOIN placed b ON b.user_id = user_b
)
SELECT t.city_a, t.state_a, t.city_b, t.state_b, count(*) AS n_pairs, x.n AS n_users_a, y.n AS n_users_b,
       count(*) / (CAST(x.n AS DOUBLE) * y.n) AS connectedness
FROM ties t JOIN size x ON x.city = t.city_a AND x.state = t.state_a
            JOIN size y ON y.city = t.city_b AND y.state = t.state_b
GROUP BY t.city_a, t.state_a, t.city_b, t.state_b, x.n, y.n
