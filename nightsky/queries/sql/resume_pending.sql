SELECT foundid, new_cutout, new_measurement, new_score, mag, mag_err, ostat
FROM {{finished_detections}}
WHERE new_cutout OR new_measurement OR new_score
