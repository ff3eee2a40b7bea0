"""Additional relational operators composed from Spark's built-in ones."""
