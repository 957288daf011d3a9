"""DataFrame-to-DataFrame operators of the metering model."""
