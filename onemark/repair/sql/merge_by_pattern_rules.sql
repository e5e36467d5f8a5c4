SELECT rule_id, status, members, survivor_objectid, survivor_globalid, rows_deleted, children_moved
FROM pattern_verdicts
