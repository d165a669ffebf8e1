"""The five business reports. Each has a ``build_`` function that accepts DataFrames from any source."""
