"""Training sets, attack classifiers, the anomaly detector and their evaluation."""
