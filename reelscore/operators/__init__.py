"""DataFrame operators: quality audits, profiling, features, splits, models."""
