"""Machine learning models for demand, cancellations and churn."""
