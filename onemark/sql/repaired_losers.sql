-- The points that the bulk repair deletes.
SELECT * FROM duplicate_members
WHERE row_id <> survivor_row_id
  AND survivor_row_id IN (SELECT survivor_row_id FROM duplicate_verdicts WHERE status = 'ok')
