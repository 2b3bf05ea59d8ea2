"""Basket analysis, store comparisons, estimates, forecasts and fitted models built on the star schema."""
