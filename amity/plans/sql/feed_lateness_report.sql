SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at - recorded_at > INTERVAL 24 HOUR) AS n_late,
       max(CAST(trunc((epoch_us(loaded_at) - epoch_us(recorded_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM friend_edges GROUP BY 1
