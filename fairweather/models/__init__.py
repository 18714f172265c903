"""Models trained on weather data. They are fitted with aggregations, so training is deterministic."""
