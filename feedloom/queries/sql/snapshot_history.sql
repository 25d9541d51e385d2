WITH calendar AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS snapshot_no
    FROM (SELECT DISTINCT snapshot_date FROM person_snapshots)
), persons AS (
    SELECT person_id, snapshot_date, snapshot_no, person_name, state, address.region, address.city
    FROM person_snapshots JOIN calendar USING (snapshot_date) WHERE person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_no, person_id ORDER BY seq DESC) = 1
), runs AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY person_id, person_name, state, region, city ORDER BY snapshot_no
    ) AS run
    FROM persons
), versions AS (
    SELECT person_id, person_name, state, region, city, run,
           min(snapshot_date) AS valid_from, max(snapshot_no) + 1 AS snapshot_no
    FROM runs GROUP BY ALL
)
SELECT person_id, valid_from, snapshot_date AS valid_to,
       row_number() OVER (PARTITION BY person_id ORDER BY valid_from)::INT AS version_no,
       person_name, state, region, city
FROM versions LEFT JOIN calendar USING (snapshot_no)
