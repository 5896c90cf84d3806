"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from lotpanel.session import stage

__all__ = ["stage"]
