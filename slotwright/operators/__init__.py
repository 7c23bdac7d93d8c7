"""DataFrame operators over the store tables and request logs."""
