"""DataFrame-to-DataFrame operators. They work per series and expect missing values to be null, never NaN."""
