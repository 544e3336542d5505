SELECT foundid, night_date, objid, desg, obsjd, band, vmag,
    coalesce(ra3sig ** 2 + dec3sig ** 2 < 150 ** 2, false) AS well_located, mag, ostat
FROM {{detections_of_comets}} JOIN nights USING (nightid) LEFT JOIN photometry USING (foundid)
WHERE night_date = (SELECT max(night_date) FROM nights)
