"""Sources and sinks: input tables, append-only zones, dated snapshots, the model store and file formats."""
