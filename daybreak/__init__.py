"""Point-in-time customer features on Spark."""
