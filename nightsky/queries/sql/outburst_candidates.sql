SELECT nightid, objid, desg, max(ostat) AS max_ostat, count(*) AS n_flagged
FROM detections JOIN photometry USING (foundid) LEFT JOIN objects USING (objid)
WHERE ostat >= 3
GROUP BY ALL
