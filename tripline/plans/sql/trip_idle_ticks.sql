WITH {{decoded}}, {{accepted}},
ticks AS (
  SELECT r.*, unnest(generate_series(1, CAST(floor((coalesce(next_arrival, run.as_of) - arrival_ms) / 900000) AS BIGINT))) AS i
  FROM running r, run
  WHERE coalesce(next_arrival, run.as_of) - arrival_ms >= 900000
)
SELECT vin, trip_start AS start_obd_timestamp, seq, arrival_ms + i * 900000 AS tick_ms, obd_time AS end_obd_timestamp,
       arrival_ms + i * 900000 AS stop_obd_timestamp, run_mileage AS mileage, run_max_speed AS max_speed, run_delay AS delay_time
FROM ticks
