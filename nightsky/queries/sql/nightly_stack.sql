SELECT objid, nightid, band, members, list(value ORDER BY k) AS pixels FROM {{stack_pixels}} GROUP BY ALL
