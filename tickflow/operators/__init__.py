"""DataFrame -> DataFrame operators over tick, reject, run and bar tables."""
