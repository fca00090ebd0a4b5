"""The MLlib demand model: feature encoding, gradient boosting, hyperparameter tuning and derived models."""
