WITH exposures AS (FROM {{announced_exposures}} WHERE night_date = DATE '2019-11-05'), ephemerides AS (
    FROM {{winning_samples}}
    WHERE DATE '1970-01-01' + floor(jd - 2440587.5)::INT BETWEEN DATE '2019-11-01' AND DATE '2019-11-30'
), kept AS (FROM detections LIMIT 0)
SELECT desg, expid, row_number() OVER (PARTITION BY desg ORDER BY obsjd, expid) AS seq, band, x, y, vmag, flux,
    flux_err,
    mag, mag_err, stack_centre
FROM {{searched_detections}} JOIN (SELECT DISTINCT objid, desg FROM ephemerides) USING (objid)
