SELECT night.nightid, night.night_date, count(foundid) AS n_detections, count(DISTINCT objid) AS n_objects,
    count(DISTINCT objid) FILTER (is_comet) AS n_comets
FROM nights AS night
JOIN nights AS earlier ON night.night_date - earlier.night_date BETWEEN 0 AND 29
LEFT JOIN detections ON detections.nightid = earlier.nightid
LEFT JOIN {{comet_classify}} USING (objid)
GROUP BY ALL
