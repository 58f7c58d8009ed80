"""File reading, listing and writing, and the persistent tables that jobs maintain."""
