"""DataFrame-to-DataFrame operators: cleaning, encoding, modeling and summaries."""
