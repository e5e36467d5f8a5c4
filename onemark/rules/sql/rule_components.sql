WITH RECURSIVE links AS (
    SELECT DISTINCT l.rule_id AS a, r.rule_id AS b
    FROM alias_members l JOIN alias_members r USING (claim)
), reach AS (
    SELECT rule_id, rule_id AS reached FROM alias_rules
    UNION
    SELECT rule_id, b FROM reach JOIN links ON a = reached
), labels AS (
    SELECT rule_id, min(reached) AS component_id FROM reach GROUP BY rule_id
), components AS (
    SELECT component_id, count(DISTINCT rule_id) AS rules, count(DISTINCT row_id) AS points,
           arg_min(row_id, seniority) AS survivor_row_id,
           count(DISTINCT [canonical_project, canonical_point]) > 1 AS canonical_conflict
    FROM labels JOIN alias_rules USING (rule_id) LEFT JOIN alias_members USING (rule_id)
    GROUP BY component_id
)
SELECT * FROM labels JOIN components USING (component_id)
