SELECT seq, any_value(shard_id) AS shard_id, any_value(system_time) AS system_time,
  any_value(event_code) AS event_code, any_value(pkg_ts) AS pkg_ts, any_value(veh_series) AS veh_series,
  any_value(vin) AS vin, any_value(data) AS data, count(*) AS copies
FROM telemetry_packets GROUP BY seq
