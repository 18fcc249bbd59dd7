"""The six published indicators and the five chart datasets."""
