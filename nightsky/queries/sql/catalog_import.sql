SELECT nightid, night_date, count(detections.foundid) AS n_detections, count(DISTINCT detections.objid) AS n_objects,
    n_objects - count(DISTINCT objects.objid) AS n_unknown, count(photometry.foundid) AS n_measured,
    count(ostat) AS n_scored
FROM nights FULL JOIN detections USING (nightid) LEFT JOIN objects USING (objid) LEFT JOIN photometry USING (foundid)
GROUP BY nightid, night_date
