WITH measured AS (
    SELECT foundid, objid, band, mag_err, floor(obsjd - 2440587.5) AS day, 1 / mag_err ** 2 AS w,
        mag - 5 * log10(if(mag_err > 0 AND rh > 0 AND delta > 0, rh * delta, NULL)) AS h
    FROM photometry JOIN detections USING (foundid)
)
SELECT now.foundid, count(past.h) AS n_history, if(n_history >= 2, fsum(past.w * past.h) / fsum(past.w), NULL)
    AS baseline,
    (baseline - now.h) / sqrt(now.mag_err ** 2 + 1 / fsum(past.w)) AS ostat
FROM measured AS now
LEFT JOIN (FROM measured WHERE h IS NOT NULL) AS past
    ON if(now.h IS NULL, NULL, now.objid) = past.objid AND now.band = past.band
    AND past.day BETWEEN now.day - 14 AND now.day - 1
GROUP BY now.foundid, now.h, now.mag_err
