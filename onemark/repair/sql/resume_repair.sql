SELECT rule_id, survivor_globalid, 1::BIGINT AS times_applied, children_moved,
       children_moved + children AS occupations_after, 1::BIGINT AS points_after
FROM alias_verdicts JOIN counted_points ON row_id = survivor_row_id
WHERE status = 'ok'
