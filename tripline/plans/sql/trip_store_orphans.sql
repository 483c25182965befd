SELECT s.id, s.vin, s.truck_id,
  CASE WHEN t.id IS NULL THEN 'no_truck' WHEN t.deleted THEN 'deleted_truck' ELSE 'vin_mismatch' END AS reason
FROM trip_store s LEFT JOIN trucks t ON t.id = s.truck_id
WHERE t.id IS NULL OR t.deleted OR t.vin IS DISTINCT FROM s.vin
