SELECT night_date, band, count(*) AS n_exposures, count(*) - count(zeropoint) AS n_uncalibrated,
    count(*) FILTER (n_messages > 1) AS n_corrected, min(obsjd) AS first_obsjd, max(obsjd) AS last_obsjd
FROM {{announced_exposures}}
GROUP BY ALL
