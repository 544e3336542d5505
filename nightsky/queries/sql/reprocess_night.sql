-- Leaves out foundid, which is any unused id for a new pair.
WITH exposures AS (FROM {{announced_exposures}} WHERE night_date = DATE '2019-11-05'), kept AS (
    FROM detections
    WHERE floor(obsjd - 2440587.5) != DATE '2019-11-05' - DATE '1970-01-01' OR expid IN (SELECT expid FROM exposures)
)
SELECT objid, expid, is_new, mag, mag_err, fresh_ostat AS ostat
FROM {{searched_detections}}
WHERE night_date = DATE '2019-11-05'
QUALIFY foundid = min(foundid) OVER (PARTITION BY objid, expid)
