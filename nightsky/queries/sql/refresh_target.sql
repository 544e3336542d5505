-- Leaves out foundid, which is any unique id.
WITH ephemerides AS (FROM {{winning_samples}} WHERE known_objid IS NOT NULL), kept AS (FROM detections LIMIT 0)
SELECT objid, expid, EXISTS (FROM detections WHERE objid = found.objid AND expid = found.expid) AS was_found, band, x,
    y,
    vmag, mag, mag_err, ostat, stack_centre
FROM {{searched_detections}} AS found
