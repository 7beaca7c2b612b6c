"""Ready-made queries. Each takes a session and a folder of input tables and returns a DataFrame.

Those that write tables also take a `store`. Pass one to keep the tables, and to resume after a
stop; without it they work in a scratch store that lasts until the application ends.
"""
