"""Multi-step batch jobs that write tables, logs, models or exports."""
