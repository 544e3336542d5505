SELECT objid, DATE '1970-01-01' + floor(obsjd - 2440587.5)::INT AS night_date, max(ostat) AS score
FROM photometry JOIN detections USING (foundid)
WHERE ostat IS NOT NULL
GROUP BY ALL
