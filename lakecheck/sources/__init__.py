"""Sources and sinks: raw deliveries, layers, history and report files."""
