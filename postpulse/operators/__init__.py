"""DataFrame -> DataFrame building blocks; the same functions serve batch and streaming plans."""
