"""DataFrame transformations: detection, features, reports and their skew-safe building blocks."""
