"""DataFrame -> DataFrame building blocks, independent of source and sink."""
