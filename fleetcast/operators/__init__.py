"""DataFrame-to-DataFrame operators of the capacity pipeline."""
