WITH ephemerides AS (FROM {{winning_samples}} WHERE known_objid IS NOT NULL), moments AS (
    SELECT foundid, a, b, obsjd AS t, ra_deg AS old_ra, dec_deg AS old_dec
    FROM {{ephemeris_segments}} JOIN detections USING (objid)
    WHERE a.jd <= obsjd AND obsjd < b.jd
), shifts AS (
    SELECT foundid, 7200 * degrees(asin(least(1, sqrt(
        sin(radians(dec_deg - old_dec) / 2) ** 2
        + cos(radians(dec_deg)) * cos(radians(old_dec)) * sin(radians(ra_deg - old_ra) / 2) ** 2
    )))) AS shift
    FROM {{interpolated_moments}}
)
SELECT objid, count(foundid) AS n_detections, count(shift) AS n_compared, count(*) FILTER (shift > 20) AS n_moved,
    avg(shift) AS mean_shift, max(shift) AS max_shift
FROM (SELECT DISTINCT objid FROM ephemerides) LEFT JOIN detections USING (objid) LEFT JOIN shifts USING (foundid)
GROUP BY objid
