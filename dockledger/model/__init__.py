"""DataFrame transformations that build the cleaned (silver) tables and the star schema (gold)."""
