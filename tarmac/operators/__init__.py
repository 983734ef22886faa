"""DataFrame -> DataFrame operators: delivery control, fact, row-level changes, audit, history, opt-in, extracts."""
