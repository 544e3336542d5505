WITH scores AS {{daily_scores}}
SELECT objid, alert.night_date, alert.score AS max_ostat,
    min(other.night_date) FILTER (other.night_date - alert.night_date BETWEEN 1 AND 14) AS next_date,
    min_by(other.score, other.night_date) FILTER (other.night_date - alert.night_date BETWEEN 1 AND 14) AS next_ostat,
    CASE WHEN next_ostat >= 3 THEN 'confirmed' WHEN next_ostat < 3 THEN 'faded' ELSE 'unobserved' END AS status,
    max(other.night_date) FILTER (other.night_date < alert.night_date AND other.score < 3) AS last_quiet_date
FROM scores AS alert JOIN scores AS other USING (objid)
WHERE alert.score >= 3
GROUP BY objid, alert.night_date, alert.score
