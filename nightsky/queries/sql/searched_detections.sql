-- The `kept` detections and the further ones that a search finds, finished.
WITH used AS (
    SELECT foundid FROM detections UNION SELECT foundid FROM photometry UNION SELECT foundid FROM cutouts
), all_detections AS MATERIALIZED (
    SELECT *, false AS is_new FROM kept
    UNION ALL BY NAME
    SELECT *, true AS is_new, (SELECT coalesce(max(foundid), 0) FROM used) + row_number() OVER () AS foundid
    FROM {{footprint_matches}} ANTI JOIN kept USING (objid, expid)
)
FROM (WITH detections AS (FROM all_detections) FROM {{finished_detections}})
