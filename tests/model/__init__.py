"""Brute-force reference implementations of all deterministic jobs, using plain Python loops over small tables.

They share no code with the library, so a bug in shared code cannot make both agree on a wrong result.
"""
