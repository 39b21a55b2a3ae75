"""Forecasting models fitted per ticker (or per request) across a table."""
