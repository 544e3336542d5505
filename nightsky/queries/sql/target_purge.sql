WITH counts AS (
    SELECT objid,
        objid IN (SELECT min(objid) FROM objects WHERE desg IN (SELECT trim(desg, ' ')
            FROM ephemeris_feed) GROUP BY desg)
            AS purged,
        (SELECT count(DISTINCT jd) FROM ephemerides WHERE objid = listed.objid) AS samples,
        (SELECT count(*) FROM detections WHERE objid = listed.objid) AS found,
        (SELECT count(*) FROM detections JOIN photometry USING (foundid) WHERE objid = listed.objid) AS measured
    FROM (SELECT objid FROM objects UNION SELECT objid FROM ephemerides UNION SELECT objid FROM detections) AS listed
)
SELECT objid, purged, if(purged, 0, samples) AS n_samples, if(purged, 0, found) AS n_detections,
    if(purged, 0, measured) AS n_measured, if(purged, found, 0) AS n_removed
FROM counts
