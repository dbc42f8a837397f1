"""Intermediate tables in the folder that all executors share."""

from classbook.session import stored

__all__ = ["stored"]
