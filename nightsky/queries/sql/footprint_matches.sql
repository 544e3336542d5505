SELECT objid, expid, nightid, obsjd, band, zeropoint, ra_deg, dec_deg,
    (side_px - 1) / 2 - xi * side_px / (2 * half_deg) AS x, (side_px - 1) / 2 + eta * side_px / (2 * half_deg) AS y,
    vmag, ra3sig, dec3sig, tmtp, rh, delta, sun_pa_deg
FROM {{positions_on_exposures}}
WHERE abs(xi) <= half_deg AND abs(eta) <= half_deg
