SELECT objid, nightid, band, floor(sqrt(dx * dx + dy * dy))::INT AS ring, count(value)::INT AS n_pixels,
    avg(value) AS mean_level, sum(sum(value)) OVER (PARTITION BY objid, nightid, band ORDER BY ring) AS enclosed,
    avg(value) FILTER (dx > 0) - avg(value) FILTER (dx < 0) AS sunward_excess
FROM {{stack_pixels}}
WHERE ring <= 6
GROUP BY objid, nightid, band, ring
