WITH points AS (
    SELECT nightid, ra_deg, dec_deg, objid FROM detections UNION ALL SELECT nightid, ra_deg, dec_deg, NULL
        FROM exposures
), placed AS (
    SELECT nightid, objid, unnest(['equatorial', 'ecliptic', 'galactic']) AS frame,
        unnest([ra_deg, ecl_lon, gal_lon]) AS lon, unnest([dec_deg, ecl_lat, gal_lat]) AS lat
    FROM {{points_in_frames}}
)
SELECT nightid, frame, floor(lon / 5)::INT AS lon_cell, least(floor((lat + 90) / 5), 35)::INT AS lat_cell,
    count(*) - count(objid) AS n_exposures, count(objid) AS n_detections, count(DISTINCT objid) AS n_targets
FROM placed
GROUP BY ALL
