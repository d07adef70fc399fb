"""Intermediate results stored in the session's shared folder."""

from gridlake.sources.tables import stored

__all__ = ["stored"]
