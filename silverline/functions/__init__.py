"""Column expressions: built-in Spark functions only, usable on batch and streaming frames."""
