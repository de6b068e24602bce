"""DataFrame-in, DataFrame-out operators over rating facts and the catalogue."""
