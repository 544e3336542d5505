SELECT nightid, night_date,
    count(DISTINCT objid) FILTER (vmag > 22 AND vmag <= 23) AS n_22_23,
    count(DISTINCT objid) FILTER (vmag > 20 AND vmag <= 22) AS n_20_22,
    count(DISTINCT objid) FILTER (vmag > 18 AND vmag <= 20) AS n_18_20,
    count(DISTINCT objid) FILTER (vmag > -99 AND vmag <= 18) AS n_le_18,
    count(DISTINCT objid) AS n_total
FROM nights LEFT JOIN (FROM {{detections_of_comets}} WHERE ra3sig ** 2 + dec3sig ** 2 < 150 ** 2) USING (nightid)
GROUP BY nightid, night_date
