SELECT 'unknown_object' AS problem, foundid AS row_id FROM detections ANTI JOIN objects USING (objid)
UNION ALL SELECT 'unknown_night', foundid FROM detections ANTI JOIN nights USING (nightid)
UNION ALL SELECT 'unknown_exposure', foundid FROM detections ANTI JOIN exposures USING (expid)
UNION ALL SELECT 'repeated_detection', foundid FROM detections
    QUALIFY foundid > min(foundid) OVER (PARTITION BY objid, expid)
UNION ALL SELECT 'implausible_vmag', foundid FROM detections WHERE NOT (vmag > -30 AND vmag < 40)
UNION ALL SELECT 'unknown_detection', foundid FROM photometry ANTI JOIN detections USING (foundid)
UNION ALL SELECT 'missing_designation', objid FROM objects WHERE coalesce(desg, '') = ''
UNION ALL SELECT 'repeated_designation', objid FROM objects WHERE desg != ''
    QUALIFY objid > min(objid) OVER (PARTITION BY desg)
