"""Entry points for all analyses and jobs. Each takes a session and an input directory and returns a DataFrame.

See ``wardlens.sources.dataset`` for the directory layout. Queries that run jobs write to new zones and directories
under the shared checkpoint directory, so they never touch production tables.
"""
