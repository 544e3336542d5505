WITH files AS (FROM product_files WHERE kind = 'stack' AND size_bytes > 0), stacks AS (
    SELECT objid, detections.nightid, band, list(foundid ORDER BY foundid) AS members, count(*) AS n_members,
        count(*) FILTER (foundid NOT IN (SELECT foundid FROM files)) AS n_unstacked
    FROM detections JOIN {{whole_cutouts}} USING (foundid)
    WHERE sun_pa_deg IS NOT NULL AND zeropoint IS NOT NULL
    GROUP BY ALL
)
SELECT objid, nightid, band, if(n_unstacked = n_members, 'missing', 'stale') AS state, n_members, n_unstacked
FROM stacks
WHERE members NOT IN (SELECT list(DISTINCT foundid ORDER BY foundid) FROM files GROUP BY file_path)
