"""Default run dates for jobs."""

# Date of the snapshot used to train the purchase model.
TRAINING_DATE = "2025-09-01"

# Date of the later snapshot that the model scores.
SCORING_DATE = "2025-10-01"
