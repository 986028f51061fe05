"""Spark ML player models: payer propensity, revenue forecasting, churn and segmentation."""
