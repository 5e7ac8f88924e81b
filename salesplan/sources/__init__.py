"""Declared schemas, readers and writers of the ERP tables and the sales fact."""
