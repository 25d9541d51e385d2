WITH RECURSIVE held AS (
    SELECT person_id, 'code' AS kind, code AS value FROM person_snapshots WHERE code <> ''
    UNION
    SELECT person_id, 'tax_no', tax_no FROM person_snapshots WHERE tax_no <> ''
), spokes AS (
    SELECT person_id, min(person_id) OVER (PARTITION BY kind, value) AS hub FROM held WHERE person_id IS NOT NULL
), edges (source, target) AS (
    SELECT person_id, hub FROM spokes UNION SELECT hub, person_id FROM spokes
), reached (person_id, origin) AS (
    SELECT DISTINCT person_id, person_id FROM person_snapshots WHERE person_id IS NOT NULL
    UNION
    SELECT target, origin FROM reached JOIN edges ON source = person_id WHERE target > origin
), labelled AS (
    SELECT person_id, min(origin) AS cluster_id FROM reached GROUP BY person_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
