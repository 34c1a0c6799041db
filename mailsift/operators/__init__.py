"""DataFrame operators: featurization, learners, ranking, sketches and metrics."""
