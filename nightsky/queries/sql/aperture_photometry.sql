WITH sums AS (
    SELECT foundid, count(*) FILTER (distance <= 3) AS n,
        if(count(value) FILTER (distance <= 3) = n, sum(value) FILTER (distance <= 3), NULL) AS total,
        median(value) FILTER (distance > 5 AND distance <= 7) AS sky,
        var_pop(value) FILTER (distance > 5 AND distance <= 7) AS variance
    FROM (SELECT *, round(sqrt((px - target_x) ** 2 + (py - target_y) ** 2), 6) AS distance FROM {{cutout_pixels}})
    GROUP BY foundid
)
SELECT foundid, sky, total - n * sky AS flux, sqrt(if(flux < 0, 0, flux) + n * variance) AS flux_err,
    zeropoint - 2.5 * log10(if(flux > 0, flux, NULL)) AS mag, if(mag IS NULL, NULL, 1.0857 * flux_err / flux) AS mag_err
FROM sums JOIN detections USING (foundid)
