"""Distributed utilities for handling data skew by site, file or item."""
