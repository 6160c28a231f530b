"""DataFrame -> DataFrame building blocks; each takes column roles as arguments."""
