"""DataFrame-to-DataFrame transformations, independent of paths, topics and triggers.

Most are lazy. Those that need data sizes or a fitted model trigger Spark jobs when called.
"""
