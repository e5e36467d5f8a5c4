SELECT min(attachment_id) AS first_attachment_id, count(*) AS copies,
       count(DISTINCT rel_globalid) AS photos, octet_length(image) AS image_bytes,
       octet_length(image) * (count(*) - 1) AS surplus_bytes
FROM attachments WHERE octet_length(image) > 0
GROUP BY image HAVING count(*) > 1
