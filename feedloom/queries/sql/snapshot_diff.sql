WITH aged AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age FROM person_snapshots
), persons AS (
    SELECT * FROM aged WHERE person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY age, person_id ORDER BY seq DESC) = 1
), compared AS (
    SELECT person_id, a.seq AS old_seq, b.seq AS new_seq,
           concat_ws(',',
               CASE WHEN a.parent_person_id IS DISTINCT FROM b.parent_person_id THEN 'parent_person_id' END,
               CASE WHEN a.code IS DISTINCT FROM b.code THEN 'code' END,
               CASE WHEN a.tax_no IS DISTINCT FROM b.tax_no THEN 'tax_no' END,
               CASE WHEN a.person_name IS DISTINCT FROM b.person_name THEN 'person_name' END,
               CASE WHEN a.state IS DISTINCT FROM b.state THEN 'state' END,
               CASE WHEN a.address.region IS DISTINCT FROM b.address.region THEN 'region' END,
               CASE WHEN a.address.city IS DISTINCT FROM b.address.city THEN 'city' END,
               CASE WHEN a.phones IS DISTINCT FROM b.phones THEN 'phones' END) AS differing
    FROM (SELECT * FROM persons WHERE age = 2) a
    FULL JOIN (SELECT * FROM persons WHERE age = 1) b USING (person_id)
)
SELECT person_id,
       CASE WHEN old_seq IS NULL THEN 'added' WHEN new_seq IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN differing END AS changed_fields, old_seq, new_seq
FROM compared
WHERE change_type <> 'changed' OR differing <> ''
