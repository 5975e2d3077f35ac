"""Composed plans: the lazy model graph, headline reports, batch jobs, ready-made queries
and the plain-SQL statements used to cross-check them."""
