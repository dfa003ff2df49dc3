WITH lists AS (
  SELECT line_id, line, string_split(line, chr(9)) AS fields FROM adjacency_lines WHERE line IS NOT NULL
),
friends AS (
  SELECT *, string_split(fields[2], ',') AS entries,
    list_filter(string_split(fields[2], ','), lambda e: NOT regexp_full_match(e, '[ \t\r\n]*0*[35][ \t\r\n]*')) AS kept,
    regexp_full_match(fields[1], '[ \r\n]*0*[35][ \r\n]*') AS own
  FROM lists
)
SELECT 'adjacency_lines' AS source, line_id,
  CASE WHEN NOT own THEN
    array_to_string(list_concat([fields[1], array_to_string(kept, ',')], fields[3:]), chr(9)) END AS line
FROM friends WHERE own OR len(kept) < len(entries)
UNION ALL
SELECT 'profile_lines', line_id, NULL FROM profile_lines
WHERE regexp_full_match(string_split(line, ',')[1], '[ \t\r\n]*0*[35][ \t\r\n]*')
