"""Read a register from files, catalogs, exports and databases, and publish new versions."""
