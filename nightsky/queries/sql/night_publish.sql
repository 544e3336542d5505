SELECT objid, band, desg, count(*) AS n_detections, avg(vmag) AS mean_vmag, min(mag) AS min_mag,
    max(ostat) AS max_ostat,
    coalesce(len(members), 0) AS n_stacked, levels AS preview
FROM detections
JOIN nights USING (nightid)
LEFT JOIN objects USING (objid)
LEFT JOIN photometry USING (foundid)
LEFT JOIN {{nightly_stack}} USING (objid, nightid, band)
LEFT JOIN {{stack_preview}} USING (objid, nightid, band)
WHERE night_date = DATE '2019-11-05'
GROUP BY ALL
