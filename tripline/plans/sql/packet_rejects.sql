WITH {{decoded}}
SELECT seq, shard_id, system_time, event_code, pkg_ts, veh_series, vin, data, reason
FROM classified WHERE reason IS NOT NULL
