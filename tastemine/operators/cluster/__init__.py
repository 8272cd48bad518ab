"""Centroid-linkage clustering of points, given as rows with a unique ``id`` and one double column per feature."""
