WITH remaining AS (
    FROM detections WHERE objid NOT IN (
        SELECT min(objid) FROM objects WHERE desg IN (SELECT trim(desg, ' ') FROM ephemeris_feed) GROUP BY desg)
)
SELECT nightid, product, coalesce(earlier.n_rows, 0) AS rows_before, coalesce(later.n_rows, 0) AS rows_after,
    coalesce(later.total, 0)::BIGINT AS total_after
FROM {{site_inventory}} AS earlier
FULL JOIN (WITH detections AS (FROM remaining) FROM {{site_inventory}}) AS later USING (nightid, product)
