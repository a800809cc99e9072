"""Raw table readers, result storage, and synthetic data generation."""
