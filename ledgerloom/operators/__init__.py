"""Transformations from DataFrames to DataFrames. None reads an input path or the clock.

Most only build a plan. A few also run a small job of their own, to measure a side before it is
broadcast, to find hot groups, or to compute once what they use twice.
"""
