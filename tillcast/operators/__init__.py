"""DataFrame operators for rollups, features, validation and monitoring."""
