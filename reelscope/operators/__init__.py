"""DataFrame transformations: skew-safe primitives, extraction, validation, merging and scoring."""
