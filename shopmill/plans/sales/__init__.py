"""Sales reports that supplement the dashboard marts."""
