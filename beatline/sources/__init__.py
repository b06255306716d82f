"""Sources and sinks: feed tables, CSV folders and the keyed incident store."""
