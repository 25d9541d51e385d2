SELECT seq, column_name, entity, text AS raw_value, date_text(text) AS parsed
FROM logged_cells
WHERE contains(lower(column_name), 'date') AND kind IS NOT NULL
QUALIFY bool_and(kind = 'string') OVER (PARTITION BY entity, column_name)
