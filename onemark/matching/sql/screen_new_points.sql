WITH inserts AS (
    SELECT *, upper(trim(projeto, ' ')) AS project_key, upper(trim(nome_ponto, ' ')) AS name_key
    FROM valid_edits WHERE op = 'insert'
), earliest AS (
    SELECT * FROM inserts
    QUALIFY row_number() OVER (PARTITION BY project_key, name_key ORDER BY edited_at, edit_id) = 1
), existing AS (
    SELECT * FROM current_points
    QUALIFY seniority = min(seniority) OVER (PARTITION BY project_key, name_key)
)
SELECT i.edit_id, i.objectid, i.projeto, i.nome_ponto,
       CASE WHEN f.edit_id IS NULL THEN 'no_key'
            WHEN p.row_id IS NOT NULL THEN 'existing'
            WHEN f.edit_id <> i.edit_id THEN 'repeat'
            ELSE 'new' END AS verdict,
       coalesce(p.objectid, f.objectid, i.objectid) AS target_objectid,
       CASE verdict WHEN 'existing' THEN p.globalid WHEN 'repeat' THEN f.globalid
                    ELSE i.globalid END AS target_globalid
FROM inserts i
LEFT JOIN earliest f USING (project_key, name_key)
LEFT JOIN existing p USING (project_key, name_key)
