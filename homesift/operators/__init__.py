"""DataFrame transformations that are independent of where their input is stored.

Most are lazy. Those that check a size, detect hot keys or reuse an intermediate result trigger Spark
jobs when they are called.
"""
