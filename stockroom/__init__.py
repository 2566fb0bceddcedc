"""stockroom: Spark jobs for a bookshop chain's catalogue, stock and reviews.

Validated loads of the raw tables, reports on stock value per author and
store, catalogue entries and reviews, and stock transfers between stores that
never lose or overdraw a copy.  Everything is built on the DataFrame and
Spark SQL APIs; see ``stockroom.jobs`` for the runnable jobs.
"""
