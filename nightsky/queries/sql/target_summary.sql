SELECT objid, desg, count(foundid) AS n_detections, count(DISTINCT nightid) AS n_nights, min(obsjd) AS first_obsjd,
    max(obsjd) AS last_obsjd, count(mag) AS n_measured, min(mag) AS min_mag,
    last(mag ORDER BY obsjd, foundid) FILTER (mag IS NOT NULL) AS latest_mag,
    count(DISTINCT nightid) FILTER (ostat >= 3) AS n_outburst_nights
FROM objects LEFT JOIN detections USING (objid) LEFT JOIN photometry USING (foundid)
GROUP BY ALL
