SELECT table_name, row_key,
    coalesce(earlier.copies, 0) AS old_copies, coalesce(later.copies, 0) AS new_copies,
    CASE WHEN old_copies = 0 THEN 'inserted' WHEN new_copies = 0 THEN 'deleted' ELSE 'updated' END
        AS change_type,
    CASE WHEN change_type = 'updated' THEN coalesce(array_to_string(
        [cell[1] FOR cell, n IN earlier.cells IF cell[2] IS DISTINCT FROM later.cells[n][2]],
        ','
    ), '') END AS changed_columns
FROM (${identified_rows}) earlier
FULL JOIN (
    WITH ${merged_names}
    SELECT * FROM (WITH ${merged_recordings} SELECT * FROM (${identified_rows}))
) later USING (table_name, row_key)
WHERE old_copies != new_copies OR changed_columns != ''
