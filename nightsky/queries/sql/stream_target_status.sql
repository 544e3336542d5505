SELECT objid, desg, foundid, nightid, obsjd, ra_deg, dec_deg, vmag, count(*) OVER target AS n_detections,
    min(obsjd) OVER target AS first_obsjd
FROM detections LEFT JOIN objects USING (objid)
WINDOW target AS (PARTITION BY objid)
QUALIFY row_number() OVER (PARTITION BY objid ORDER BY obsjd DESC, foundid DESC) = 1
