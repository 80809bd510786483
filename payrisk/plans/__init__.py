"""Multi-stage plans: model training and scoring, and the end-to-end jobs."""
