-- The negative day number stands in for a night id wherever only the grouping matters.
SELECT expid, DATE '1970-01-01' + floor(obsjd - 2440587.5)::INT AS night_date, obsjd, ra_deg, dec_deg, half_deg, band,
    zeropoint, side_px, count(*) OVER (PARTITION BY expid) AS n_messages, -floor(obsjd - 2440587.5)::BIGINT AS nightid
FROM {{pointing_messages}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY expid ORDER BY received_at DESC, msgid DESC) = 1
