"""Column-level helpers. Every helper returns a ``Column`` built from Spark's own functions."""
