"""Jobs composed from operators: loading, incremental loading, analysis outputs and the dashboard."""
