"""DataFrame utilities that keep task sizes bounded regardless of key skew."""
