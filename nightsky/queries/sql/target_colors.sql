WITH measured AS {{good_measurements}}, pairs AS (
    SELECT objid, nightid, g.mag - r.mag AS color
    FROM measured AS g JOIN measured AS r USING (objid, nightid)
    WHERE g.band = 'g' AND r.band = 'r'
    QUALIFY row_number() OVER (PARTITION BY g.foundid ORDER BY abs(g.obsjd - r.obsjd), r.obsjd, r.foundid) = 1
)
SELECT objid, count(*) AS n_pairs, count(DISTINCT nightid) AS n_nights, median(color) AS median_color,
    min(color) AS min_color, max(color) AS max_color
FROM pairs
GROUP BY objid
