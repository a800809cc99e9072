"""Training sets, fitted models and their predictions."""
