WITH dated AS (FROM {{stack_pixels}} JOIN nights USING (nightid)), differences AS (
    SELECT objid, now.nightid, band, k, dx, dy, count(*) AS n_history, now.value - median(past.value) AS difference
    FROM dated AS now JOIN dated AS past USING (objid, band, k, dx, dy)
    WHERE now.night_date - past.night_date BETWEEN 1 AND 14
    GROUP BY objid, now.nightid, band, k, dx, dy, now.value
)
SELECT objid, nightid, band, n_history, sum(difference) FILTER (dx * dx + dy * dy <= 9) AS excess,
    list(difference ORDER BY k) AS pixels
FROM differences
GROUP BY ALL
