WITH claims AS (
    SELECT 'alias' AS kind, rule_id, claim, canonical_project, canonical_point
    FROM alias_members JOIN alias_rules USING (rule_id)
    UNION
    SELECT 'pattern', rule_id, claim, canonical_project, canonical_point
    FROM pattern_members JOIN pattern_rules USING (rule_id)
)
SELECT l.kind AS left_kind, l.rule_id AS left_rule_id,
       r.kind AS right_kind, r.rule_id AS right_rule_id, count(*) AS shared_claims,
       l.canonical_project IS NOT DISTINCT FROM r.canonical_project
           AND l.canonical_point IS NOT DISTINCT FROM r.canonical_point AS same_canonical
FROM claims l JOIN claims r ON l.claim = r.claim AND (l.kind, l.rule_id) < (r.kind, r.rule_id)
GROUP BY ALL
