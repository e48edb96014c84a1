"""Jobs that write warehouse tables and return the stored results.

A job that takes a `warehouse` keeps its tables and checkpoints there, so reruns only process
new data. If none is given, the job runs in a new scratch warehouse.
"""
