"""DataFrame transformations for profiles, chart data and periods, and the skew-resistant primitives they use."""
