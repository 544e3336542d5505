WITH moments AS (
    FROM (
        SELECT *, unnest(generate_series(floor(a.jd)::BIGINT, floor(b.jd)::BIGINT)) + 0.75::DOUBLE AS t
        FROM {{ephemeris_segments}}
    )
    WHERE a.jd <= t AND t < b.jd
)
SELECT objid, DATE '1970-01-01' + floor(t - 2440587.5)::INT AS night_date, ra_deg, dec_deg, vmag, ra3sig, dec3sig, tmtp,
    rh, delta, sun_pa_deg
FROM {{interpolated_moments}}
