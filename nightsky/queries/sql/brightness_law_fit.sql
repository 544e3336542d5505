WITH points AS (
    SELECT objid, band, rh, 2.5 * log10(rh) AS u, mag - 5 * log10(delta) AS v, 1 / mag_err ** 2 AS w,
        sum(w * u) OVER series / sum(w) OVER series AS mean_u, sum(w * v) OVER series / sum(w) OVER series AS mean_v
    FROM {{good_measurements}} JOIN {{comet_classify}} USING (objid)
    WHERE is_comet AND h IS NOT NULL
    WINDOW series AS (PARTITION BY objid, band)
), fits AS (
    SELECT objid, band, count(*) AS n_points, sum(w * (u - mean_u) * (v - mean_v)) / sum(w * (u - mean_u) ** 2)
        AS activity,
        any_value(mean_v) - activity * any_value(mean_u) AS abs_mag
    FROM points
    GROUP BY objid, band
    HAVING n_points >= 5 AND max(rh) >= 1.05 * min(rh)
)
SELECT objid, band, n_points, abs_mag, activity, sqrt(sum(w * (v - abs_mag - activity * u) ** 2) / sum(w)) AS rms
FROM fits JOIN points USING (objid, band)
GROUP BY ALL
