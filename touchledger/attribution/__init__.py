"""Attribute payments and registrations to visits."""
