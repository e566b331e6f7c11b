"""Statistical and ML models. All data passes run in Spark; only parameters are collected."""
