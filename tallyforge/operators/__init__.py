"""DataFrame transformations parameterised by column name."""
