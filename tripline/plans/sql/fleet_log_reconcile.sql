WITH ch AS (SELECT DISTINCT ON (change_id) * FROM truck_changes),
t AS (SELECT max(changed_at) AS t FROM truck_changes),
latest AS (
  SELECT id, arg_max(op, (changed_at, change_id)) AS op, arg_max(vin, (changed_at, change_id)) AS vin,
    arg_max_null(company_id, (changed_at, change_id)) AS company_id, arg_max_null(team_id, (changed_at, change_id)) AS team_id,
    arg_max(deleted, (changed_at, change_id)) AS deleted
  FROM ch, t WHERE changed_at <= t.t GROUP BY id
),
l AS (SELECT * FROM latest WHERE op <> 'delete')
SELECT coalesce(l.id, r.id) AS id,
  CASE WHEN r.id IS NULL THEN 'log_only' WHEN l.id IS NULL THEN 'register_only' ELSE 'different' END AS status
FROM l FULL OUTER JOIN trucks r ON l.id = r.id
WHERE l.id IS NULL OR r.id IS NULL OR l.vin IS DISTINCT FROM r.vin OR l.company_id IS DISTINCT FROM r.company_id
   OR l.team_id IS DISTINCT FROM r.team_id OR l.deleted IS DISTINCT FROM r.deleted
