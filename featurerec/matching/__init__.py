"""Find, score and count items that share features.

``join`` enumerates every pair. The other modules compute exact top-k matches and pair counts
without enumerating the pairs generated by hot (very frequent) features.
"""
