WITH revised AS (FROM {{winning_samples}} WHERE known_objid IS NOT NULL), merged AS (
    SELECT * EXCLUDE (desg, known_objid) FROM revised
    UNION BY NAME
    FROM ephemerides SEMI JOIN revised USING (objid) ANTI JOIN revised USING (objid, jd)
), former AS (FROM detections)
FROM (
    WITH ephemerides AS (FROM merged), kept AS (FROM former LIMIT 0), boxes AS (
        SELECT *, greatest(ra3sig, 0) / 3600 AS reach_xi, greatest(dec3sig, 0) / 3600 AS reach_eta
        FROM {{positions_on_exposures}}
        WHERE abs(xi) - half_deg <= reach_xi AND abs(eta) - half_deg <= reach_eta
    )
    SELECT objid, expid, greatest(abs(xi), abs(eta)) <= half_deg AS on_image,
        (side_px - 1) / 2 - xi * side_px / (2 * half_deg) AS x, (side_px - 1) / 2 + eta * side_px / (2 * half_deg) AS y,
        if(reach_xi > 0, (least(xi + reach_xi, half_deg) - greatest(xi - reach_xi, -half_deg)) / (2 * reach_xi), 1)
        * if(reach_eta > 0,
            (least(eta + reach_eta, half_deg) - greatest(eta - reach_eta, -half_deg)) / (2 * reach_eta), 1)
            AS box_share,
        EXISTS (FROM former WHERE objid = boxes.objid AND expid = boxes.expid) AS was_found, mag
    FROM boxes LEFT JOIN (SELECT objid, expid, mag FROM {{searched_detections}}) USING (objid, expid)
)
