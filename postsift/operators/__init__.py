"""DataFrame-to-DataFrame building blocks: rules, matching, ranking, flattening, graphs, models."""
