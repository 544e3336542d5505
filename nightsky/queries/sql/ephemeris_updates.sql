SELECT nightid, objid, row_number() OVER (PARTITION BY nightid ORDER BY max(rate) DESC, objid)::INT AS position,
    desg, max(rate) AS max_rate
FROM {{stream_ephemeris_updates}} LEFT JOIN objects USING (objid)
GROUP BY nightid, objid, desg
