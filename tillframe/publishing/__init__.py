"""Jobs that publish the dashboard and revenue tables for downstream tools."""
