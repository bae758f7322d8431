"""Statistical models for imputation, classification, clustering, forecasting and scoring."""
