"""DataFrame -> DataFrame operators over the sales tables."""
