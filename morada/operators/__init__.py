"""DataFrame-to-DataFrame transformations that do not read or write tables of their own.

Operators that adapt to their input (hot keys, large groups, dense locations) eagerly run a small
Spark job to profile it. All others are lazy and only build a query plan.
"""
