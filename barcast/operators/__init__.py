"""DataFrame operators over the typed bar table and its derivatives."""
