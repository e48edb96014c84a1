"""Table definitions, expressed as DataFrame transformations. Nothing in this package writes data."""
