SELECT * EXCLUDE (night_date)
FROM (WITH nights AS (SELECT DISTINCT nightid, NULL AS night_date FROM detections) FROM {{magnitude_coverage}})
WHERE n_total > 0
