SELECT objid, expid, nightid, greatest(3600 * (abs(xi) - half_deg), 0) AS miss_ra,
    greatest(3600 * (abs(eta) - half_deg), 0) AS miss_dec
FROM {{positions_on_exposures}}
WHERE miss_ra <= greatest(ra3sig, 0) AND miss_dec <= greatest(dec3sig, 0) AND miss_ra + miss_dec > 0
