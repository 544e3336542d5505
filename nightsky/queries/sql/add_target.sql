-- Leaves out objid and foundid, which are any unused ids.
WITH ephemerides AS (FROM {{winning_samples}} WHERE known_objid IS NULL), kept AS (FROM detections LIMIT 0)
SELECT desg, expid, night_date, band, x, y, vmag, mag, mag_err, ostat, stack_centre
FROM {{searched_detections}} JOIN (SELECT DISTINCT objid, desg FROM ephemerides) USING (objid)
