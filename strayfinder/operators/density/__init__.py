"""Exact density-based outlier detection and clustering (DBSCAN; Ester et al., 1996) without all-pairs comparison.

* ``grid``: the feature space, its grid cells and their bounding boxes.
* ``cores``: core point and noise classification.
* ``contact``: checking whether two point sets come within the radius of each other.
* ``clusters``: cluster labelling.
* ``novelty``: novelty detection for new rows against the dense regions of a stored baseline.
* ``neighbours``: each point's k nearest neighbours.
* ``selection``: tuning the radius and the minimum number of neighbours.
"""
