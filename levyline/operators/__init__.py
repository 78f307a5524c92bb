"""DataFrame transformations: cleaning, validation, modelling, merging and skew handling."""
