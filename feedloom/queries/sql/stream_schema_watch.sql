SELECT entity, column_name, kind AS json_kind, count(*) AS n_cells, min(seq) AS first_seq,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM logged_cells
WHERE kind IS NOT NULL
GROUP BY ALL
