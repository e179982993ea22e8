"""Model training components: feature stages, regressors, trainers and hyperparameter tuning."""
