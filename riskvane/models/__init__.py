"""Models fitted per series or across all series.

Spark partitions the series and aggregates sufficient statistics; NumPy does the computation within
each task. Results collected to the driver have a fixed size, such as a 36 by 36 matrix.
"""
