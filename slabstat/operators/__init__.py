"""DataFrame-to-DataFrame operators: flattening, upserts and analyses."""
