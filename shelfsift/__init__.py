"""Shelfsift turns crawled book catalogues and quote lists into a clean, audited dataset on Spark."""

__version__ = "0.1.0"
