-- Alias rules with their lists split into trimmed, upper-cased pieces.
SELECT *,
       [upper(trim(piece, ' '))
        FOR piece IN regexp_split_to_array(projects, '[[:space:]]*,[[:space:]]*')] AS project_list,
       [upper(trim(piece, ' '))
        FOR piece IN regexp_split_to_array(points, '[[:space:]]*,[[:space:]]*')] AS name_list
FROM alias_rules
