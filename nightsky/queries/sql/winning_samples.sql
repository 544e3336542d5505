WITH replies AS (
    SELECT replyid, received_at, trim(desg, ' ') AS desg,
        if(json_valid(payload), payload, NULL) -> '$.samples[*]' AS samples
    FROM ephemeris_feed
), samples AS (
    SELECT *, [
        if(json_type(sample -> key) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(sample ->> key AS DOUBLE), NULL)
        FOR key IN ['jd', 'ra_deg', 'dec_deg', 'vmag', 'ra3sig', 'dec3sig', 'tmtp', 'rh', 'delta', 'sun_pa_deg']
    ] AS number
    FROM (SELECT * EXCLUDE (samples), unnest(samples) AS sample, generate_subscripts(samples, 1) AS place FROM replies)
)
SELECT desg, number[1] AS jd, number[2] AS ra_deg, number[3] AS dec_deg, number[4] AS vmag, number[5] AS ra3sig,
    number[6] AS dec3sig, number[7] AS tmtp, number[8] AS rh, number[9] AS delta, number[10] AS sun_pa_deg,
    known_objid,
    -- A negative number stands in for the id of a new target.
    coalesce(known_objid, -dense_rank() OVER (ORDER BY desg)) AS objid
FROM samples LEFT JOIN (SELECT desg, min(objid) AS known_objid FROM objects GROUP BY desg) USING (desg)
WHERE desg != '' AND ra_deg >= 0 AND ra_deg < 360 AND abs(dec_deg) <= 90
    AND floor(jd - 2440587.5) BETWEEN DATE '2017-10-15' - DATE '1970-01-01' AND DATE '2020-12-31' - DATE '1970-01-01'
QUALIFY row_number() OVER (PARTITION BY desg, jd ORDER BY received_at DESC, replyid DESC, place DESC) = 1
