"""Business logic as DataFrame transformations. Nothing in this package writes tables."""
