"""Column builders: parsing of raw text, ratios, rounding and elapsed time."""
