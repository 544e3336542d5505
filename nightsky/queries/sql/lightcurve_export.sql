SELECT foundid, objid, desg, row_number() OVER (PARTITION BY objid ORDER BY obsjd, foundid) AS seq, obsjd, band, tmtp,
    rh,
    delta, flux, mag, mag_err, ostat
FROM photometry JOIN detections USING (foundid) LEFT JOIN objects USING (objid)
