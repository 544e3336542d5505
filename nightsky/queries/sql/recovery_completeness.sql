SELECT band, floor(vmag * 2) / 2 AS vmag_bin, count(*) AS n_detections, count(attempt.foundid) AS n_attempted,
    count(*) FILTER (recovered) AS n_recovered, count(DISTINCT objid) FILTER (recovered) AS n_objects_recovered,
    n_recovered / nullif(n_attempted, 0) AS completeness
FROM detections
LEFT JOIN (SELECT foundid, mag IS NOT NULL AND mag_err > 0 AND mag_err <= 0.2 AS recovered FROM photometry) AS attempt
    USING (foundid)
WHERE vmag > 0 AND vmag < 30 AND ra3sig ** 2 + dec3sig ** 2 < 150 ** 2
GROUP BY band, vmag_bin
