"""General-purpose DataFrame transformations, designed to stay parallel under key skew."""
