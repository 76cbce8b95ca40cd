"""Model-fitting jobs: estimation, forecasting, clustering, scoring and adjustment."""
