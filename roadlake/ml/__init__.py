"""Feature encoding, classifiers and model evaluation using MLlib."""
