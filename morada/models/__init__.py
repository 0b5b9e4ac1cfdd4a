"""Per-market price models: preprocessing, training, tuning, evaluation and explanation.

Listings stay in Spark throughout. Only statistics, weights and scores are collected to the driver.
"""
