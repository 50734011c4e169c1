"""Fuel-price business logic, implemented as DataFrame transformations."""
