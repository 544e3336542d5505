-- Every detection once all pending cutouts, measurements and stacks are made. `fresh_ostat` is a new score.
WITH old_cutouts AS {{whole_cutouts}}, old_photometry AS (FROM photometry), new_cutouts AS (
    SELECT *, 15 AS width, 15 AS height FROM {{cutout_extract}} ANTI JOIN old_cutouts USING (foundid)
)
FROM (
    WITH cutouts AS (FROM old_cutouts UNION ALL BY NAME FROM new_cutouts), photometry AS (
        SELECT *, false AS new_measurement FROM old_photometry
        UNION ALL BY NAME
        SELECT *, true AS new_measurement FROM {{aperture_photometry}} ANTI JOIN old_photometry USING (foundid)
    )
    SELECT detections.*, DATE '1970-01-01' + floor(obsjd - 2440587.5)::INT AS night_date, flux, flux_err, mag, mag_err,
        coalesce(photometry.ostat, scores.ostat) AS ostat, scores.ostat AS fresh_ostat, centres.value AS stack_centre,
        foundid IN (SELECT foundid FROM new_cutouts) AS new_cutout, new_measurement IS TRUE AS new_measurement,
        photometry.ostat IS NULL AND scores.ostat IS NOT NULL AS new_score
    FROM detections
    LEFT JOIN photometry USING (foundid)
    LEFT JOIN {{outburst_score}} AS scores USING (foundid)
    LEFT JOIN (FROM {{stack_pixels}} WHERE dx = 0 AND dy = 0) AS centres USING (objid, nightid, band)
)
