SELECT *, sqrt((ra3sig - earlier.ra3sig) ** 2 + (dec3sig - earlier.dec3sig) ** 2) / nullif(obsjd - earlier.obsjd, 0)
    AS rate
FROM (SELECT *, lag(detections) OVER (PARTITION BY objid ORDER BY obsjd, foundid) AS earlier FROM detections)
