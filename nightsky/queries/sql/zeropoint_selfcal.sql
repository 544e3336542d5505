WITH RECURSIVE points AS (
    SELECT objid, measured.nightid, measured.band, expid, mag, exposures.zeropoint
    FROM {{good_measurements}} AS measured JOIN exposures USING (expid)
    WHERE mag_err <= 0.1 AND exposures.zeropoint IS NOT NULL
), passes AS (
    SELECT DISTINCT 0 AS pass, expid, 0::DOUBLE AS shift FROM points
    UNION ALL
    SELECT pass + 1, expid, sum(mag - level) / (count(*) + 1)
    FROM (SELECT *, avg(mag - shift) OVER (PARTITION BY objid, nightid, band) AS level
        FROM passes JOIN points USING (expid))
    WHERE pass < 10
    GROUP BY pass, expid
)
SELECT expid, count(*) AS n_points, zeropoint, zeropoint - shift AS zeropoint_cal
FROM passes JOIN points USING (expid)
WHERE pass = 10
GROUP BY ALL
