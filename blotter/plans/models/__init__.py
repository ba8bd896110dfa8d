"""Forecasting, clustering and model evaluation on the corrected crime totals."""
