SELECT foundid, objid, desg FROM detections LEFT JOIN objects USING (objid)
