SELECT seq, shard_id, system_time, event_code, pkg_ts, veh_series, vin, data
FROM telemetry_packets WHERE event_code = 'DRIVETIMER'
