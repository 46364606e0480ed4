"""DataFrame-to-DataFrame operators: quality rules, features, profiles, drift, merges."""
