WITH {{decoded}}, {{accepted}}
SELECT seq, vin, obd_time, coalesce(obd_time < pmax, false) AS late FROM marked
