SELECT nightid, 'snapshot' AS product, count(*) AS n_rows, count(mag) AS total
FROM detections LEFT JOIN photometry USING (foundid) GROUP BY nightid
UNION ALL SELECT nightid, 'previews', count(*), sum(list_sum(levels)) FROM {{stack_preview}} GROUP BY nightid
UNION ALL SELECT nightid, frame, count(*), sum(n_detections) FROM {{sky_coverage}} GROUP BY nightid, frame
