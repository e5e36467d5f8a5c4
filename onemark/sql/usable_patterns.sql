-- Each pair of a rule's project and name patterns, unless one ends in a dangling backslash.
SELECT rule_id,
       if(regexp_full_match(project, '(?s)([^\\]|\\.)*'), lower(project), NULL) AS project_pattern,
       if(regexp_full_match(name, '(?s)([^\\]|\\.)*'), lower(name), NULL) AS name_pattern
FROM pattern_rules, unnest(projects) AS p(project), unnest(points) AS n(name)
