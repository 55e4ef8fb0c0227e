"""Rating log pipelines: holdout splits, negative sampling and recommenders."""
