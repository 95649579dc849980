"""Cleaning, imputation and reporting for scanned shopping receipts."""
