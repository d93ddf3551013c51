"""DataFrame-to-DataFrame operators of the signal job."""
