SELECT objid, nightid, band, k, k % 15 - 7 AS dx, k // 15 - 7 AS dy, list(foundid ORDER BY foundid) AS members,
    median(scaled) AS value
FROM (
    SELECT *, (value - median(value) OVER (PARTITION BY foundid)) * 10 ** (0.4 * (25 - zeropoint)) AS scaled
    FROM {{aligned_pixels}}
    WHERE zeropoint IS NOT NULL
)
GROUP BY objid, nightid, band, k
