"""DataFrame operators: page assembly, witness lines, selection, n-grams, statistics, training sets."""
