"""Readers for the rating tables, their raw text deliveries and zip archives."""
