"""Models trained on the catalog, likes and clicks.

Model state that scales with the data (per-feature statistics, centroids, factors) is stored in tables. MLlib is
only used for models with a small, fixed number of inputs.
"""
