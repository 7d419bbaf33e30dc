"""DataFrame operators: features, ranking, scoring, metrics and boundaries."""
