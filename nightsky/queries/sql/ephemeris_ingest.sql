-- Leaves out objid, which is any unused id for a new target.
WITH winners AS {{winning_samples}}
SELECT * EXCLUDE (objid, known_objid), true AS from_feed FROM winners
UNION BY NAME
SELECT * EXCLUDE (objid), false AS from_feed
FROM ephemerides JOIN (SELECT DISTINCT objid, desg FROM winners) USING (objid) ANTI JOIN winners USING (objid, jd)
