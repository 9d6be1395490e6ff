"""Jobs that load source deliveries and uploads into clean staging tables and quarantine invalid records."""
