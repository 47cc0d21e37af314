"""Shared column expressions for business definitions: money, dates and order measures."""
