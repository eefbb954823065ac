"""Catalog reports and jobs composed from the generic operators.

Each report is a function of the cleaned catalog (and, where needed, the
rating guide or the change feed) returning a lazy DataFrame; ``run_*``
functions read the tables from a folder and call them.
"""
