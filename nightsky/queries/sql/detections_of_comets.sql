SELECT detections.*, desg FROM detections JOIN {{comet_classify}} USING (objid) WHERE is_comet
