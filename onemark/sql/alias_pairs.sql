-- Each distinct pair of a project and a name that an alias rule lists.
SELECT DISTINCT rule_id, project_key, name_key
FROM alias_lists, unnest(project_list) AS p(project_key), unnest(name_list) AS n(name_key)
