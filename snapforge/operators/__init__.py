"""DataFrame operators: standardize, deduplicate, classify, merge, dimension joins."""
