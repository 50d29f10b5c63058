"""Declarative data model: table specs, the organization's table definitions and role permissions."""
