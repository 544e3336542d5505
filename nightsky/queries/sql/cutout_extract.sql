WITH tiles AS (SELECT DISTINCT * FROM image_tiles WHERE len(pixels) = width * height), places AS (
    SELECT foundid, nightid, expid, k, x - floor(x + 0.5) + 7 AS target_x, y - floor(y + 0.5) + 7 AS target_y,
        floor(x + 0.5)::BIGINT - 7 + k % 15 AS px, floor(y + 0.5)::BIGINT - 7 + k // 15 AS py
    FROM (FROM detections SEMI JOIN tiles USING (expid)), range(225) AS place(k)
), exposed AS (
    SELECT expid, 16 * tile_x + k % width AS px, 16 * tile_y + k // width AS py, value
    FROM (SELECT * EXCLUDE (pixels), unnest(pixels) AS value, generate_subscripts(pixels, 1) - 1 AS k FROM tiles)
)
SELECT foundid, nightid, target_x, target_y, list(value ORDER BY k) AS pixels
FROM places LEFT JOIN exposed USING (expid, px, py)
GROUP BY ALL
