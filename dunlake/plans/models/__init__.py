"""Machine learning models for call answer probability, payment propensity, discount uplift and debtor segmentation."""
