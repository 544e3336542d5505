WITH cut AS (SELECT foundid FROM {{whole_cutouts}}), files AS (FROM product_files WHERE size_bytes > 0)
SELECT stage, foundid, objid, nightid
FROM detections JOIN (
    SELECT 'cutout' AS stage, foundid FROM detections ANTI JOIN cut USING (foundid)
    UNION SELECT 'projection', foundid FROM cut ANTI JOIN (FROM files WHERE kind = 'projection') USING (foundid)
    UNION SELECT 'stack', foundid FROM files ANTI JOIN (FROM files WHERE kind = 'stack') USING (foundid)
        WHERE kind = 'projection'
    UNION SELECT 'preview', foundid FROM files ANTI JOIN (FROM files WHERE kind = 'preview') USING (foundid)
        WHERE kind = 'stack'
    UNION SELECT 'measure', foundid FROM cut ANTI JOIN photometry USING (foundid)
    UNION SELECT 'score', foundid FROM photometry WHERE mag IS NOT NULL AND ostat IS NULL
) USING (foundid)
