WITH RECURSIVE persons AS (
    SELECT person_id, parent_person_id FROM person_snapshots
    WHERE person_id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM person_snapshots)
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) = 1
), trees (person_id, outcome, root_id, depth) AS (
    SELECT person_id, if(parent_person_id IS NULL, 'rooted', 'dangling'), person_id, 0
    FROM persons WHERE parent_person_id IS NULL OR parent_person_id NOT IN (SELECT person_id FROM persons)
    UNION ALL
    SELECT persons.person_id, outcome, root_id, depth + 1
    FROM trees JOIN persons ON parent_person_id = trees.person_id
)
SELECT person_id, coalesce(outcome, 'loop') AS outcome, root_id, depth
FROM persons LEFT JOIN trees USING (person_id)
