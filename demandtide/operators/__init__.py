"""Storage-independent DataFrame transformations.

Many take ``by``, the grouping columns that identify a series, such as a product or a store.
"""
