SELECT row_id, objectid, globalid, survivor_row_id, survivor_globalid, children AS children_moved
FROM repaired_losers
