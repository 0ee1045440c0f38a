"""Readers for data delivered by upstream systems."""
