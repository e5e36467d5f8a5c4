WITH sides AS (
    SELECT rule_id,
           upper(trim(canonical_project, ' ')) AS project_key,
           upper(trim(canonical_point, ' ')) AS name_key,
           unnest([project_list, name_list]) AS pieces,
           unnest([project_key, name_key]) AS canonical
    FROM alias_lists
), assessed AS (
    SELECT *,
           canonical IS NOT NULL AND NOT coalesce(list_contains(pieces, canonical), false)
               AS unlisted,
           EXISTS (SELECT 1 FROM current_points p
                   WHERE p.project_key = sides.project_key AND p.name_key = sides.name_key) AS borne
    FROM sides
)
SELECT DISTINCT rule_id, problem
FROM assessed, unnest([
    if(pieces IS NULL, 'missing_list', NULL),
    if(coalesce(canonical, '') = '', 'missing_canonical', NULL),
    if(list_contains(pieces, ''), 'blank_alias', NULL),
    if(list_unique(pieces) < len(pieces), 'repeated_alias', NULL),
    if(unlisted, 'canonical_unlisted', NULL),
    if(unlisted AND borne, 'rename_collision', NULL)
]) AS problems(problem)
WHERE problem IS NOT NULL
