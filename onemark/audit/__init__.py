"""Read-only reports on the current register: duplicates, links, quality and quick estimates."""
