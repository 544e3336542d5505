WITH neighbours AS (
    SELECT foundid, objid, detections.nightid, band, zeropoint, k,
        target_x - (k % 15 - 7) * sin(radians(sun_pa_deg)) - (k // 15 - 7) * cos(radians(sun_pa_deg)) AS at_x,
        target_y + (k % 15 - 7) * cos(radians(sun_pa_deg)) - (k // 15 - 7) * sin(radians(sun_pa_deg)) AS at_y,
        floor(at_x)::BIGINT + corner % 2 AS px, floor(at_y)::BIGINT + corner // 2 AS py,
        (1 - abs(at_x - px)) * (1 - abs(at_y - py)) AS weight
    FROM {{whole_cutouts}} JOIN detections USING (foundid), range(225) AS place(k), range(4) AS corners(corner)
)
SELECT foundid, objid, nightid, band, zeropoint, k, if(count(value) = count(*), sum(weight * value), NULL) AS value
FROM neighbours LEFT JOIN {{cutout_pixels}} USING (foundid, px, py)
WHERE weight >= 1e-9
GROUP BY foundid, objid, nightid, band, zeropoint, k
