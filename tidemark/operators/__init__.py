"""DataFrame operators: windows, running values, sequences, timers, lookups and sketches."""
