"""The star schema builders and the durable warehouse."""
