WITH ch AS (SELECT DISTINCT ON (change_id) * FROM truck_changes),
t AS (SELECT max(changed_at) AS t FROM truck_changes),
latest AS (
  SELECT id, arg_max(op, (changed_at, change_id)) AS op, arg_max(vin, (changed_at, change_id)) AS vin,
    arg_max_null(company_id, (changed_at, change_id)) AS company_id, arg_max_null(team_id, (changed_at, change_id)) AS team_id,
    arg_max(deleted, (changed_at, change_id)) AS deleted
  FROM ch, t WHERE changed_at <= t.t GROUP BY id
)
SELECT id, vin, company_id, team_id, deleted FROM latest WHERE op <> 'delete'
