WITH RECURSIVE links AS (
    SELECT a.objid, b.objid AS other
    FROM detections AS a JOIN detections AS b USING (expid)
    WHERE a.objid != b.objid AND round(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2), 6) <= 6
    GROUP BY ALL
    HAVING count(DISTINCT expid) >= 3
), reached AS (
    FROM links UNION SELECT reached.objid, links.other FROM reached JOIN links ON reached.other = links.objid
)
SELECT objid, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE objid = reached.objid) AS n_links
FROM reached
GROUP BY objid
