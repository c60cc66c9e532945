"""Models trained on feature snapshots: seven-day purchase prediction and customer segmentation."""
