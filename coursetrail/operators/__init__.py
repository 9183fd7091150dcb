"""DataFrame-to-DataFrame building blocks: extracts, integrity checks, history maintenance, series."""
