"""DataFrame -> DataFrame operators of the traffic pipeline."""
