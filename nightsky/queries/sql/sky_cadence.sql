WITH visits AS (
    SELECT floor(ra_deg)::INT AS ra_cell, least(floor(dec_deg), 89)::INT AS dec_cell, band,
        DATE '1970-01-01' + floor(obsjd - 2440587.5)::INT AS date, count(*) AS n
    FROM exposures
    GROUP BY ALL
)
SELECT ra_cell, dec_cell, band, sum(n)::BIGINT AS n_exposures, count(*) AS n_dates, min(date) AS first_date,
    max(date) AS last_date, median(gap) AS median_gap, max(gap)::INT AS max_gap
FROM (SELECT *, date - lag(date) OVER (PARTITION BY ra_cell, dec_cell, band ORDER BY date) AS gap FROM visits)
GROUP BY ALL
