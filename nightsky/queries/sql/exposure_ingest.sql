WITH announced AS {{announced_exposures}}
SELECT new.* EXCLUDE (n_messages, nightid), CASE
    WHEN old.expid IS NULL THEN 'inserted'
    WHEN (new.obsjd, new.ra_deg, new.dec_deg, new.half_deg, new.band, new.zeropoint, new.side_px) IS NOT DISTINCT FROM
        (old.obsjd, old.ra_deg, old.dec_deg, old.half_deg, old.band, old.zeropoint, old.side_px) THEN 'kept'
    ELSE 'updated'
END AS outcome
FROM announced AS new LEFT JOIN exposures AS old ON new.expid = old.expid
UNION ALL
SELECT expid, DATE '1970-01-01' + floor(obsjd - 2440587.5)::INT, obsjd, ra_deg, dec_deg, half_deg, band, zeropoint,
    side_px, 'kept'
FROM exposures ANTI JOIN announced USING (expid)
