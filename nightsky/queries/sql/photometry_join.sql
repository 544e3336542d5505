SELECT foundid, objid, nightid, obsjd, band, mag, mag_err, ostat FROM photometry JOIN detections USING (foundid)
