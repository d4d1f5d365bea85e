"""DataFrame transformations that turn log lines into action values and slates."""
