"""DataFrame-to-DataFrame steps of the recommender.

popularity    order lines per product, minimum support, the popular-product cut and its ties
interactions  purchases (lines joined to their orders) and the customer-by-product count cells
similarity    pair sums from a customer self join, cosine scores, exact thresholds
recommend     single-product lookups, ranked batch recommendations, recommendation lists
matrix        dense id positions, encoded cells, sparse vectors, a wide pivot
profile       input and matrix size profiles, declared-key checks
validation    orphan order lines, invariants of a published pairs table
approx        sketch-based counts and a sampled similarity for very large inputs
"""
