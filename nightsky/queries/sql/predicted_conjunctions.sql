WITH positions AS {{ephemeris_interpolate}}
SELECT a.night_date, a.objid AS objid_a, b.objid AS objid_b, 7200 * degrees(asin(least(1, sqrt(
    sin(radians(a.dec_deg - b.dec_deg) / 2) ** 2
    + cos(radians(a.dec_deg)) * cos(radians(b.dec_deg)) * sin(radians(a.ra_deg - b.ra_deg) / 2) ** 2
)))) AS sep_arcsec
FROM positions AS a JOIN positions AS b ON a.night_date = b.night_date AND a.objid < b.objid
WHERE sep_arcsec <= 150
