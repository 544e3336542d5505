-- Leaves out nightid, which is any unused id for a new date.
WITH merged AS {{exposure_ingest}}, dates AS (
    SELECT unnest(generate_series(min(night_date), max(night_date), INTERVAL 1 DAY))::DATE AS night_date
    FROM (SELECT night_date FROM merged UNION SELECT night_date FROM nights)
)
SELECT night_date, nightid IS NULL AS is_new, count(expid) AS n_exposures, nights.exposures AS logged,
    min(obsjd) AS first_obsjd, max(obsjd) AS last_obsjd
FROM dates LEFT JOIN nights USING (night_date) LEFT JOIN merged USING (night_date)
GROUP BY ALL
