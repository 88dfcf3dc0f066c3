"""Intermediate tables in the folder that the whole cluster shares."""

from starloom.session import staged

__all__ = ["staged"]
