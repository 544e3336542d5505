SELECT * EXCLUDE (obsjd) FROM {{footprint_matches}}
