"""Data sources and sinks: logs, the topic, stored tables and external stores."""
