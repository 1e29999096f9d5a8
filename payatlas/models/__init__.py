"""Models for clustering, cluster explainability and salary prediction."""
