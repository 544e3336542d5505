SELECT nightid,
    count(*) FILTER (passes) AS n_passed,
    count(*) FILTER (passes IS NULL) AS n_unknown,
    count(*) FILTER (NOT passes) AS n_too_uncertain,
    count(DISTINCT objid) FILTER (passes) AS n_objects_kept,
    count(DISTINCT objid) - n_objects_kept AS n_objects_lost
FROM (SELECT *, ra3sig ** 2 + dec3sig ** 2 < 150 ** 2 AS passes FROM detections)
GROUP BY nightid
