-- Every object on every exposure of its hemisphere, in gnomonic coordinates.
WITH moments AS (
    SELECT objid, a, b, obsjd AS t, exposures.* EXCLUDE (ra_deg, dec_deg), radians(ra_deg) AS ra0,
        radians(dec_deg) AS dec0
    FROM {{ephemeris_segments}} JOIN exposures ON a.jd <= obsjd AND obsjd < b.jd
)
SELECT *, radians(ra_deg) - ra0 AS hour, radians(dec_deg) AS dec1,
    sin(dec0) * sin(dec1) + cos(dec0) * cos(dec1) * cos(hour) AS depth,
    degrees(cos(dec1) * sin(hour) / depth) AS xi,
    degrees((cos(dec0) * sin(dec1) - sin(dec0) * cos(dec1) * cos(hour)) / depth) AS eta
FROM {{interpolated_moments}}
WHERE depth > 0
