WITH steps AS (
    SELECT *, lag(score) OVER dates >= 3 AND night_date - lag(night_date) OVER dates <= 14 AS continues
    FROM {{daily_scores}}
    WINDOW dates AS (PARTITION BY objid ORDER BY night_date)
)
SELECT objid, min(night_date) AS start_date, max(night_date) AS end_date, count(*) AS n_dates,
    first(night_date ORDER BY score DESC, night_date) AS peak_date, max(score) AS peak_ostat
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY objid ORDER BY night_date) AS episode
    FROM steps)
WHERE score >= 3
GROUP BY objid, episode
