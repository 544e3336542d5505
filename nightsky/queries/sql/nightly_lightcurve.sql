SELECT objid, nightid, band, count(*) AS n_points, any_value(mean) AS mean_mag, 1 / sqrt(sum(w)) AS mean_err,
    sum(w * (mag - mean) ** 2) / nullif(count(*) - 1, 0) AS chi2
FROM (
    SELECT *, 1 / mag_err ** 2 AS w, sum(w * mag) OVER night / sum(w) OVER night AS mean
    FROM photometry JOIN detections USING (foundid)
    WHERE mag IS NOT NULL AND mag_err > 0
    WINDOW night AS (PARTITION BY objid, nightid, band)
)
GROUP BY ALL
