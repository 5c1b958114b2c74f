"""Skew-resistant DataFrame operators that Spark lacks, designed to avoid sending all rows of a key to one task."""
