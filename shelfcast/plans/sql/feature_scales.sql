SELECT * EXCLUDE (first_id) FROM running_feature_scales
