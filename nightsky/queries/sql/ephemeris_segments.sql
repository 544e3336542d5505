SELECT objid, sample AS a, lead(sample) OVER (PARTITION BY objid ORDER BY jd) AS b
FROM (
    SELECT DISTINCT *, cos(radians(dec_deg)) * cos(radians(ra_deg)) AS ux,
        cos(radians(dec_deg)) * sin(radians(ra_deg)) AS uy, sin(radians(dec_deg)) AS uz
    FROM ephemerides
) AS sample
