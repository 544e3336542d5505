SELECT kind, product, count(*) AS n_members, count(*) - count(objid) AS n_missing,
    if(count(objid) = 0, 'delete', 'rebuild') AS action
FROM (
    SELECT 'cutout' AS kind, foundid::VARCHAR AS product, foundid FROM cutouts
    UNION SELECT 'photometry', foundid::VARCHAR, foundid FROM photometry
    UNION SELECT kind, file_path, foundid FROM product_files
) LEFT JOIN detections USING (foundid)
GROUP BY kind, product
HAVING n_missing > 0
