"""Nearest-neighbour classification and linear regression."""
