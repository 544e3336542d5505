WITH steps AS (SELECT *, obsjd - lag(obsjd) OVER (PARTITION BY objid ORDER BY obsjd) AS gap FROM detections)
SELECT objid, DATE '1970-01-01' + floor(min(obsjd) - 2440587.5)::INT AS start_date, min(obsjd) AS first_obsjd,
    max(obsjd) AS last_obsjd, count(*) AS n_detections, min(vmag) AS min_vmag
FROM (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY objid ORDER BY obsjd) AS run FROM steps)
GROUP BY objid, run
