SELECT foundid, objid, desg, night_date, obsjd, vmag FROM {{detections_of_comets}} LEFT JOIN nights USING (nightid)
