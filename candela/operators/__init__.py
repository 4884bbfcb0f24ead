"""DataFrame operators: series layout, indicators, labels, splits, metrics, requests, monitoring."""
