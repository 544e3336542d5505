SELECT nightid, objid, row_number() OVER (PARTITION BY nightid ORDER BY count(*) DESC, objid)::INT AS position,
    desg, count(*) AS n_detections
FROM {{detections_of_comets}}
GROUP BY nightid, objid, desg
QUALIFY position <= 5 OR n_detections > 9
