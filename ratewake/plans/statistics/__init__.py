"""Correlation, regression and analysis of variance between rates and prices."""
