WITH split_lines AS (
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
SELECT user_id, name, street, city, state, dob, updated_at FROM cur
