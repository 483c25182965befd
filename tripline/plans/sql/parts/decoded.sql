-- Packets that arrived by the run time (default: the last arrival) and pass the
-- event-code and device-time filters, one row per seq, with payload status,
-- reject reason and the seven decoded signals.
run AS (SELECT max(epoch_us(system_time)) // 1000 AS as_of FROM telemetry_packets),
raw AS (
  SELECT * FROM telemetry_packets
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
),
kept AS (
  SELECT r.*, epoch_us(r.system_time) // 1000 AS arrival_ms
  FROM raw r, run
  WHERE epoch_us(r.system_time) // 1000 <= run.as_of
    AND r.event_code = 'DRIVETIMER'
    AND r.pkg_ts IS NOT NULL AND r.pkg_ts <= run.as_of
),
shaped AS (
  SELECT *,
    CASE
      WHEN data IS NULL THEN 'null_data'
      WHEN data IN ('', '{}') THEN 'empty'
      WHEN NOT json_valid(data) THEN 'bad_json'
      WHEN json_type(data) <> 'OBJECT' THEN 'bad_json'
      WHEN regexp_matches(data, ':\s*-?(NaN|Infinity)\s*[,}]') THEN 'bad_json'
    END AS pre
  FROM kept
),
keyed AS (
  SELECT *,
    CASE WHEN pre IS NULL THEN json_keys(data) END AS ks,
    CASE WHEN pre IS NULL THEN json_extract(data, '$.*') END AS vs
  FROM shaped
),
picked AS (
  SELECT *,
    vs[len(ks) - list_position(list_reverse(ks), 'V015') + 1] AS j_mileage,
    vs[len(ks) - list_position(list_reverse(ks), 'T055') + 1] AS j_oil,
    vs[len(ks) - list_position(list_reverse(ks), 'E010') + 1] AS j_power,
    vs[len(ks) - list_position(list_reverse(ks), 'V112') + 1] AS j_urea,
    vs[len(ks) - list_position(list_reverse(ks), 'V019') + 1] AS j_speed,
    vs[len(ks) - list_position(list_reverse(ks), 'GPS002') + 1] AS j_lng,
    vs[len(ks) - list_position(list_reverse(ks), 'GPS003') + 1] AS j_lat,
    list_position(ks, 'V015') IS NOT NULL AS h_mileage,
    list_position(ks, 'T055') IS NOT NULL AS h_oil,
    list_position(ks, 'E010') IS NOT NULL AS h_power,
    list_position(ks, 'V112') IS NOT NULL AS h_urea,
    list_position(ks, 'V019') IS NOT NULL AS h_speed,
    list_position(ks, 'GPS002') IS NOT NULL AS h_lng,
    list_position(ks, 'GPS003') IS NOT NULL AS h_lat
  FROM keyed
),
typed AS (
  SELECT *,
    CASE WHEN NOT h_mileage OR json_type(j_mileage) = 'NULL' THEN 'none'
         WHEN json_type(j_mileage) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'num'
         WHEN json_type(j_mileage) = 'VARCHAR' AND regexp_matches(j_mileage ->> '$', '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'str'
         WHEN json_type(j_mileage) = 'VARCHAR' AND trim(j_mileage ->> '$') = 'NaN' THEN 'none'
         ELSE 'bad' END AS k_mileage,
    CASE WHEN NOT h_oil OR json_type(j_oil) = 'NULL' THEN 'none'
         WHEN json_type(j_oil) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'num'
         WHEN json_type(j_oil) = 'VARCHAR' AND regexp_matches(j_oil ->> '$', '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'str'
         WHEN json_type(j_oil) = 'VARCHAR' AND trim(j_oil ->> '$') = 'NaN' THEN 'none'
         ELSE 'bad' END AS k_oil,
    CASE WHEN NOT h_power OR json_type(j_power) = 'NULL' THEN 'none'
         WHEN json_type(j_power) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'num'
         WHEN json_type(j_power) = 'VARCHAR' AND regexp_matches(j_power ->> '$', '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'str'
         WHEN json_type(j_power) = 'VARCHAR' AND trim(j_power ->> '$') = 'NaN' THEN 'none'
         ELSE 'bad' END AS k_power,
    CASE WHEN NOT h_urea OR json_type(j_urea) = 'NULL' THEN 'none'
         WHEN json_type(j_urea) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'num'
         WHEN json_type(j_urea) = 'VARCHAR' AND regexp_matches(j_urea ->> '$', '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'str'
         WHEN json_type(j_urea) = 'VARCHAR' AND trim(j_urea ->> '$') = 'NaN' THEN 'none'
         ELSE 'bad' END AS k_urea,
    CASE WHEN NOT h_speed OR json_type(j_speed) = 'NULL' THEN 'none'
         WHEN json_type(j_speed) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'num'
         WHEN json_type(j_speed) = 'VARCHAR' AND regexp_matches(j_speed ->> '$', '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN 'str'
         WHEN json_type(j_speed) = 'VARCHAR' AND trim(j_speed ->> '$') = 'NaN' THEN 'none'
         ELSE 'bad' END AS k_speed
  FROM picked
),
classified AS (
  SELECT seq, shard_id, system_time, event_code, pkg_ts, veh_series, vin, data, arrival_ms,
    coalesce(pre, CASE WHEN 'bad' IN (k_mileage, k_oil, k_power, k_urea, k_speed) THEN 'bad_signal' ELSE 'ok' END) AS status,
    CASE WHEN vin IS NULL THEN 'null_vin' WHEN veh_series IS NULL THEN 'null_series'
         WHEN coalesce(pre, CASE WHEN 'bad' IN (k_mileage, k_oil, k_power, k_urea, k_speed) THEN 'bad_signal' ELSE 'ok' END) NOT IN ('ok', 'empty')
         THEN coalesce(pre, 'bad_signal') END AS reason,
    CASE WHEN pre IS NULL AND 'bad' NOT IN (k_mileage, k_oil, k_power, k_urea, k_speed) THEN 1 ELSE 0 END AS is_ok,
    CASE k_mileage WHEN 'num' THEN j_mileage::DOUBLE WHEN 'str' THEN trim(j_mileage ->> '$')::DOUBLE END AS v_mileage,
    CASE k_oil WHEN 'num' THEN j_oil::DOUBLE WHEN 'str' THEN trim(j_oil ->> '$')::DOUBLE END AS v_oil,
    CASE k_power WHEN 'num' THEN j_power::DOUBLE WHEN 'str' THEN trim(j_power ->> '$')::DOUBLE END AS v_power,
    CASE k_urea WHEN 'num' THEN j_urea::DOUBLE WHEN 'str' THEN trim(j_urea ->> '$')::DOUBLE END AS v_urea,
    CASE k_speed WHEN 'num' THEN j_speed::DOUBLE WHEN 'str' THEN trim(j_speed ->> '$')::DOUBLE END AS v_speed,
    CASE WHEN NOT h_lng THEN NULL WHEN json_type(j_lng) = 'VARCHAR' THEN j_lng ->> '$'
         WHEN json_type(j_lng) IN ('UBIGINT', 'BIGINT') THEN j_lng::VARCHAR
         WHEN json_type(j_lng) = 'DOUBLE' THEN (j_lng::DOUBLE)::VARCHAR END AS v_lng,
    CASE WHEN NOT h_lat THEN NULL WHEN json_type(j_lat) = 'VARCHAR' THEN j_lat ->> '$'
         WHEN json_type(j_lat) IN ('UBIGINT', 'BIGINT') THEN j_lat::VARCHAR
         WHEN json_type(j_lat) = 'DOUBLE' THEN (j_lat::DOUBLE)::VARCHAR END AS v_lat
  FROM typed
),
decoded AS (
  SELECT seq, system_time, vin, pkg_ts AS obd_time, veh_series AS series, arrival_ms,
    CASE WHEN is_ok = 1 THEN v_mileage END AS mileage,
    CASE WHEN is_ok = 1 THEN v_oil END AS oil,
    CASE WHEN is_ok = 1 THEN v_power END AS power,
    CASE WHEN is_ok = 1 THEN v_urea END AS urea,
    CASE WHEN is_ok = 1 THEN v_speed END AS speed,
    CASE WHEN is_ok = 1 THEN v_lng END AS lng,
    CASE WHEN is_ok = 1 THEN v_lat END AS lat
  FROM classified WHERE reason IS NULL
)
