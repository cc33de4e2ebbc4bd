"""Ready-made queries: each takes a session and a data folder, and uses the default settings.

A query that writes tables puts them in scratch space; call the job in ``panelforge.plans`` or
``panelforge.streaming`` to keep them. Where a result can be stated in SQL, a constant beside the
query states it for DuckDB, deliberately in the plainest way, and the tests compare the two.
"""
