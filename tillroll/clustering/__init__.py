"""Nearest-neighbour search, dimensionality reduction and clustering of vectors.

All modules operate on *points*: DataFrames with a unique bigint ``id`` and a fixed-length ``vector``.
Spark partitions and shuffles the points; NumPy does the computation on one bounded block at a time.

Suggested reading order:

* ``centres``, ``cells``, ``neighbors``: k-means, the spatial index, and the nearest-neighbour search that uses it.
* ``pca``, ``graph``, ``layout``: UMAP initialisation, weighted graph construction and layout optimisation.
* ``reachability`` (with ``anchors``, ``basins``, ``bridges``, ``spanning``): the HDBSCAN spanning tree.
* ``density`` (with ``condensing``): the cluster hierarchy and cluster selection.
* ``categories``, ``placement``: voting on the results, and projecting new points into an existing layout.
"""
