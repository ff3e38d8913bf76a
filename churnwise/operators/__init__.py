"""DataFrame-to-DataFrame operators for each layer."""
