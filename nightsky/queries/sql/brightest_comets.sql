SELECT nightid, objid, row_number() OVER (PARTITION BY nightid ORDER BY avg(vmag), objid)::INT AS position,
    desg, avg(vmag) AS mean_vmag
FROM {{detections_of_comets}}
WHERE ra3sig ** 2 + dec3sig ** 2 < 150 ** 2
GROUP BY nightid, objid, desg
HAVING count(vmag) > 0
QUALIFY position <= 5
