"""Machine learning models that generalise beyond the observed transitions."""
