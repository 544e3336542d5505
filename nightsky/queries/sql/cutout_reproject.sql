SELECT foundid, objid, nightid, band, list(value ORDER BY k) AS pixels FROM {{aligned_pixels}} GROUP BY ALL
