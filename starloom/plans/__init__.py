"""Named jobs: each takes a session and a bronze root and returns a DataFrame.

The bronze root holds the raw feeds (see ``starloom.sources.feeds``).  Jobs
build the silver and gold layers lazily from it, so one query plans the
whole chain and Catalyst prunes what the result does not need.
"""
