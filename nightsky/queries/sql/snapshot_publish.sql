SELECT foundid, objid, desg, night_date, obsjd, band, ra_deg, dec_deg, vmag, mag, mag_err, ostat
FROM detections LEFT JOIN objects USING (objid) LEFT JOIN nights USING (nightid) LEFT JOIN photometry USING (foundid)
