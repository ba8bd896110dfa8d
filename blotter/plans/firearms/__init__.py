"""Victims of murder by firearm."""
