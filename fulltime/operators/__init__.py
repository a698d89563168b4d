"""DataFrame -> DataFrame building blocks; they chain with ``DataFrame.transform``."""
