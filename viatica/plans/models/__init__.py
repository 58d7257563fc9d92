"""Machine learning models trained on the Silver tables."""
