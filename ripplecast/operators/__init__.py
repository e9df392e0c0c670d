"""DataFrame operators: text statistics, scalers, sampling, metrics and clustering."""
