WITH {{decoded}}, {{accepted}},
caps AS (SELECT vehicle_series, arg_max(coalesce(fuel_tank_volume, 0.0), id) AS cap FROM series_standards GROUP BY vehicle_series),
readings AS (
  SELECT a.*, lag(oil) OVER (PARTITION BY vin ORDER BY seq) AS before
  FROM accepted a LEFT JOIN caps ON series = vehicle_series WHERE oil <> 0 AND (cap IS NULL OR oil <= cap)
),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR oil <= before) OVER (PARTITION BY vin ORDER BY seq ROWS UNBOUNDED PRECEDING) AS rise FROM readings
)
SELECT vin, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(obd_time, seq) AS before_ms, arg_max(obd_time, seq) AS after_ms,
       arg_min(oil, seq) AS oil_before, arg_max(oil, seq) AS oil_after, round(arg_max(oil, seq) - arg_min(oil, seq), 3) AS litres,
       arg_max_null(lng, seq) AS lng, arg_max_null(lat, seq) AS lat
FROM numbered GROUP BY vin, rise HAVING round(arg_max(oil, seq) - arg_min(oil, seq), 3) >= 20
