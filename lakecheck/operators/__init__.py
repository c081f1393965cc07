"""DataFrame operators: checks, keys, repairs, scoring, profiles and defects."""
