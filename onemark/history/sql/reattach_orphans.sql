SELECT row_id, objectid, o.globalid, parentglobalid, final_globalid AS new_parentglobalid,
       if(final_globalid IS NULL, 'unresolved', 'reattached') AS status
FROM current_occupations o
LEFT JOIN forwarding f ON f.globalid = parentglobalid AND f.status = 'resolved'
WHERE NOT EXISTS (SELECT 1 FROM current_points p WHERE p.globalid = parentglobalid)
