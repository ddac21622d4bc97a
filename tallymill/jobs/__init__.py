"""Batch jobs and reports over orders, customers, users and datasets."""
