WITH blocks AS (
    SELECT objid, nightid, band, k // 45 * 5 + k % 15 // 3 AS block, avg(value) AS mean,
        min(avg(value)) OVER stack AS low, max(avg(value)) OVER stack AS high
    FROM {{stack_pixels}}
    GROUP BY objid, nightid, band, block
    WINDOW stack AS (PARTITION BY objid, nightid, band)
)
SELECT objid, nightid, band,
    list(coalesce(if(high - low >= 1e-6, floor(255 * (mean - low) / (high - low) + 0.5), 0), 0)::INT ORDER BY block)
        AS levels
FROM blocks
GROUP BY ALL
