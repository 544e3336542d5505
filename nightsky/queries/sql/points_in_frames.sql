-- `points` holds ra_deg and dec_deg.
WITH angles AS (
    SELECT *, radians(ra_deg) AS a, radians(dec_deg) AS d, radians(23.4392911) AS e,
        radians(ra_deg - 192.85948) AS h, radians(27.12825) AS p
    FROM points
), vectors AS (
    SELECT *, cos(d) * cos(a) AS ex, cos(d) * sin(a) * cos(e) + sin(d) * sin(e) AS ey,
        sin(d) * cos(e) - cos(d) * sin(a) * sin(e) AS ez, sin(d) * cos(p) - cos(d) * sin(p) * cos(h) AS gx,
        cos(d) * sin(h) AS gy, sin(d) * sin(p) + cos(d) * cos(p) * cos(h) AS gz
    FROM angles
)
SELECT *, (degrees(atan2(ey, ex)) + 360) % 360 AS ecl_lon, degrees(atan2(ez, sqrt(ex ** 2 + ey ** 2))) AS ecl_lat,
    (122.93192 - degrees(atan2(gy, gx)) + 360) % 360 AS gal_lon, degrees(atan2(gz, sqrt(gx ** 2 + gy ** 2))) AS gal_lat
FROM vectors
