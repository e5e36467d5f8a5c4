-- The points that the pattern rules delete.
SELECT * FROM pattern_members
WHERE globalid <> survivor_globalid
  AND rule_id IN (SELECT rule_id FROM pattern_verdicts WHERE status = 'ok')
