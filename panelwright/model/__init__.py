"""Classifier that predicts whether a state's crime rate is above the average for that year."""
