SELECT foundid, target_x, target_y, k % width AS px, k // width AS py, value::DOUBLE AS value
FROM (SELECT * EXCLUDE (pixels), unnest(pixels) AS value, generate_subscripts(pixels, 1) - 1 AS k
    FROM {{whole_cutouts}})
