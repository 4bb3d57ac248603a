"""Output sinks: restartable tables, the event store, the archive and CSV result directories."""
