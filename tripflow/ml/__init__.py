"""Linear regression on numeric and categorical features, and the tip model built with it."""
