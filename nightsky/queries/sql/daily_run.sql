-- Leaves out foundid, which is any unused id.
WITH kept AS (FROM detections), inserted AS (
    SELECT announced.* REPLACE (coalesce(nights.nightid, announced.nightid) AS nightid)
    FROM {{announced_exposures}} AS announced ANTI JOIN exposures USING (expid) LEFT JOIN nights USING (night_date)
)
SELECT objid, expid, desg, night_date, band, x, y, mag, mag_err, ostat, stack_centre
FROM (WITH exposures AS (FROM inserted) FROM {{searched_detections}}) LEFT JOIN objects USING (objid)
WHERE is_new
