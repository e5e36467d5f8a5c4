WITH problems AS (
    SELECT m.*, unnest([
        if(EXISTS (SELECT 1 FROM duplicate_members x
                   WHERE x.globalid = m.globalid AND x.survivor_row_id <> m.survivor_row_id),
           'overlap', NULL),
        if(row_id = survivor_row_id AND globalid IS NULL, 'null_survivor_id', NULL),
        if(objectid <> survivor_objectid AND children = 0, 'childless_loser', NULL),
        if(objectid <> survivor_objectid AND children > 0
           AND EXISTS (SELECT 1 FROM duplicate_members x
                       WHERE x.globalid = m.globalid AND x.survivor_row_id = m.survivor_row_id
                         AND x.row_id <> m.row_id AND x.objectid <> x.survivor_objectid),
           'moved_mismatch', NULL),
        if(objectid = survivor_objectid AND row_id <> survivor_row_id, 'deleted_mismatch', NULL)
    ]) AS problem
    FROM duplicate_members m
)
SELECT row_id, problem, project_key AS projeto, name_key AS nome_ponto, objectid, globalid
FROM problems WHERE problem IS NOT NULL
