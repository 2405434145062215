"""Credit default models: feature preparation, MLlib training, persistence and scoring."""
