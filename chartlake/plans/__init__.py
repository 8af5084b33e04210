"""DataFrame transformations for the medallion layers, shared by batch and streaming jobs."""
