WITH bounds AS (
    SELECT (max(night_date) - DATE '1970-01-01' + 1) + 2440587.5::DOUBLE AS opens, opens + 16 AS closes FROM nights
), covered AS (
    SELECT objid, a.jd AS from_jd, b.jd AS to_jd FROM {{ephemeris_segments}} WHERE b.jd - a.jd <= 4
), starts AS (
    SELECT objid, opens AS start_jd FROM objects, bounds UNION SELECT objid, to_jd FROM covered
)
SELECT objid, row_number() OVER (PARTITION BY objid ORDER BY start_jd)::INT AS gap_no, desg, start_jd,
    least(closes, (SELECT min(from_jd) FROM covered WHERE objid = starts.objid AND from_jd > start_jd)) AS stop_jd
FROM starts JOIN objects USING (objid), bounds
WHERE start_jd >= opens AND start_jd < closes
    AND NOT EXISTS (FROM covered WHERE objid = starts.objid AND from_jd <= start_jd AND start_jd < to_jd)
