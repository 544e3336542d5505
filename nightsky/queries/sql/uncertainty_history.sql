SELECT foundid, objid, earlier.obsjd AS last_obsjd, earlier.ra3sig AS last_ra3sig, earlier.dec3sig AS last_dec3sig, rate
FROM {{detection_steps}}
