"""DataFrame -> DataFrame building blocks over typed event tables."""
