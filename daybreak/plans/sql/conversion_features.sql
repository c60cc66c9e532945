SELECT customer_id, COLUMNS('_conv_') FROM ${feature_snapshot}
