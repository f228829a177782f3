"""DataFrame-to-DataFrame operators: rollups, profiles, repairs, ordering, features, models."""
