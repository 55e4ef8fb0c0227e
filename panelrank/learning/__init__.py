"""Distributed model training. Data stays on the executors; the driver holds only bounded-size parameters."""
