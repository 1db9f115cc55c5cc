"""Algorithms on graphs built from shared features and top-k recommendation lists.

Each iteration is checkpointed to the shared directory, so at most one iteration is recomputed after executor loss.
"""
