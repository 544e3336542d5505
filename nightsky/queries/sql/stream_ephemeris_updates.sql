SELECT foundid, objid, nightid, earlier.foundid AS last_foundid, rate
FROM {{detection_steps}}
WHERE ra3sig < earlier.ra3sig AND dec3sig < earlier.dec3sig AND rate > 0.3 AND sqrt(ra3sig ** 2 + dec3sig ** 2) < 5
