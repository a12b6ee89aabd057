"""Output sinks: warehouse tables, relational databases, CSV files and the notification service."""
