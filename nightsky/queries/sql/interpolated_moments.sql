-- `moments` holds a time t and the samples a and b around it.
SELECT * EXCLUDE (a, b), (t - a.jd) / (b.jd - a.jd) AS f,
    a.ux + f * (b.ux - a.ux) AS px, a.uy + f * (b.uy - a.uy) AS py, a.uz + f * (b.uz - a.uz) AS pz,
    (degrees(atan2(py, px)) + 360) % 360 AS ra_deg, degrees(atan2(pz, sqrt(px ** 2 + py ** 2))) AS dec_deg,
    a.vmag + f * (b.vmag - a.vmag) AS vmag, a.ra3sig + f * (b.ra3sig - a.ra3sig) AS ra3sig,
    a.dec3sig + f * (b.dec3sig - a.dec3sig) AS dec3sig, a.tmtp + f * (b.tmtp - a.tmtp) AS tmtp,
    a.rh + f * (b.rh - a.rh) AS rh, a.delta + f * (b.delta - a.delta) AS delta,
    fmod(a.sun_pa_deg + f * (fmod(b.sun_pa_deg - a.sun_pa_deg + 180, 360) - 180), 360) % 360 AS sun_pa_deg
FROM moments
