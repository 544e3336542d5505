SELECT *, mag - 5 * log10(if(rh > 0 AND delta > 0, rh * delta, NULL)) AS h
FROM detections JOIN photometry USING (foundid)
WHERE mag IS NOT NULL AND mag_err > 0 AND mag_err <= 0.2
