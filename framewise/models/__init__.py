"""Statistical models for profiles: robust estimation, regression, clustering and factor models."""
