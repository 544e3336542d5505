SELECT objid, band, count(*) FILTER (NOT recent) AS n_earlier, count(*) FILTER (recent) AS n_recent,
    median(mag - vmag) FILTER (NOT recent) AS median_earlier, median(mag - vmag) FILTER (recent) AS median_recent,
    median_earlier - median_recent AS brightening
FROM (
    SELECT *, (DATE '1970-01-01' + floor(obsjd - 2440587.5)::INT > (SELECT max(night_date) - 14 FROM nights)) IS TRUE
        AS recent
    FROM {{good_measurements}}
    WHERE vmag > 0 AND vmag < 30
)
GROUP BY objid, band
