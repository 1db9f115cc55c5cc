"""DataFrame transformations that turn a catalog into recommendation lists.

The operators share these table schemas:

========  ==========================================================
catalog   ``item_id, features`` (most important first), one per item
postings  ``item_id, feature_id, feature_rank``
scores    ``item_id, other_id, score``
lists     scores with each entry's 1-based ``position``
recs      ``item_id, recs``: an array of ``(other_id, score)``
========  ==========================================================

Id columns keep their input data type, so feature ids can also be strings.
"""
