"""DataFrame-to-DataFrame transformations.

Most operators are lazy and only build a query plan. Those that depend on the data (hot keys, group
sizes, loop convergence) eagerly run small jobs and materialize intermediate tables in the
cluster's shared directory.
"""
