SELECT rule_id, status, members, distinct_ids, null_ids,
       survivor_objectid, survivor_globalid, rows_deleted, children_moved
FROM alias_verdicts
