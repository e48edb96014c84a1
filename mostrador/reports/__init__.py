"""Reports. Each takes a directory of raw tables or a `Model`, such as one backed by a warehouse.

The dashboard reads the star schema. All other reports read sales built from current versions, where each
order line is counted once. Orders are included regardless of status, and nulls form their own group.
"""
