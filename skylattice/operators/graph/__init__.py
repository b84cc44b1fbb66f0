"""The airport graph: a directed multigraph with one edge per flight.

Algorithms run on routes (distinct airport pairs with their flight counts), so flights are scanned
only once regardless of the number of iterations. Airport codes are compared exactly, and ties are
broken by the smallest code.
"""
