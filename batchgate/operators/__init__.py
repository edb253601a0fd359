"""DataFrame operators of the loader: staging, rules, keys, changes and merges."""
