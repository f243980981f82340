"""DataFrame operators: profiling, labelling, features, models, evaluation, monitoring."""
