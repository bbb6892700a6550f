"""DataFrame-to-DataFrame operators: preparation, reports, features, the training matrix,
data-quality checks and approximate aggregates."""
